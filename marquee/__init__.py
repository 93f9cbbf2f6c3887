"""marquee: Spark-native analytics for a film catalogue.

The library ingests landed film-API responses into catalogue tables, profiles
them, measures return on investment (ROI) by genre, country, period and
keyword, relates synopsis text to ROI with TF-IDF, searches and clusters
synopsis vectors, and trains, evaluates and probes random-forest models.

Every operator is a DataFrame-in, DataFrame-out function (or a Spark ML stage);
``marquee.plans`` composes them into named jobs that take ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
