"""DataFrame operators: service calendar, running trips, stop visits, stop and line frequency,
shapes, stop-to-stop segments and feed quality."""
