"""flowtier: network-flow risk tiering on Apache Spark.

The package reads summarised network-flow records, cleans and pseudonymises
them, derives model features, maps attack labels to four risk tiers, trains
and evaluates classifiers, and turns predictions into response actions.
Every step is a DataFrame transformation so that Catalyst plans the work and
the cluster scales it.
"""

__version__ = "0.1.0"
