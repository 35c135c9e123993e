"""contrail: flight-delay and airport-weather analytics on Spark.

Loads multi-year airline on-time records and scraped daily airport weather,
cleans and joins them, summarises delays by route, airport, carrier, calendar,
time of day, cause and weather, and trains and evaluates delay regressions.
Every operator takes and returns DataFrames; paths and the session are
arguments.
"""

__version__ = "0.1.0"
