"""Short-stay rental market analytics on Spark DataFrames.

Raw scraped snapshots (listings, hosts, locations, nightly prices, property
adverts, review counts) become typed silver tables, weekly and per-wave
gold metrics, and a per-market build-investment answer.
"""

__version__ = "0.1.0"
