"""nimbus: station weather analytics on Spark DataFrames.

The package turns wide, dirty weather files (one column per station) into
long reading tables, enriches stations with coordinates, time zones and
countries, converts readings to local time and answers two families of
questions over them:

* persistence: where does a condition (for example ``sky is clear``) hold
  for enough hours on enough days in every month of a season;
* seasonal contrast: which stations show the largest gap between summer
  and winter afternoon temperatures, ranked within their country, with the
  previous year's position.

It also maintains the tables incrementally (file-at-a-time ingestion,
station dimension merges) and follows a live feed of station readings with
Structured Streaming.

Modules
-------
functions  column expressions (parsing, time, distance, XML)
sources    table and file readers, result sinks
operators  DataFrame -> DataFrame building blocks
plans      one job per question, taking ``(spark, data_dir)``
streaming  Structured Streaming jobs over the live feed
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
