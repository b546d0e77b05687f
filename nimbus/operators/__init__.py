"""DataFrame -> DataFrame building blocks.

wide         wide files -> long readings, headers, quarantine
stations     coordinates, nearest zone, countries, station dimension
nearest      exact nearest-neighbour join through grid cells
localize     zone join and local wall-clock time
persistence  condition hours -> days -> months -> station-years
seasonal     seasonal means, country ranks, previous-year pivot
feed         live-feed corrections, repeats, lateness, hourly means
"""
