"""Reading and writing: typed feed tables, CSV text of raw deliveries, landing, zip archives,
map layers and Shapefile sets."""
