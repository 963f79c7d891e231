"""Column expressions and batch kernels: service-day times, time windows, geometry, nearest
points on a polyline and UTM projection."""
