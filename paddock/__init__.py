"""paddock: a Spark-native lakehouse for motor-racing data.

Dated CSV/JSON feeds are loaded into typed tables, fact feeds are deduped and
upserted batch by batch, and presentation marts (race results, season
standings, era-neutral dominance rankings) are derived from them.  Every job is
a DataFrame plan: Spark shuffles, joins and ranks the data; Python only wires
the plans together.
"""

__version__ = "0.1.0"
