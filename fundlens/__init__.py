"""fundlens: Spark-native analytics for crowdfunding campaign exports.

The package cleans raw campaign exports, profiles them, counts words in text
corpora, builds text and categorical features, trains, tunes, evaluates and
saves success classifiers, and keeps prepared tables current from batches and
streams.  Every step is a DataFrame-to-DataFrame function so that Catalyst
plans the work and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
