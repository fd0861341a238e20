"""Standalone imports that require only an input folder and write their tables to shared scratch space."""

from pyspark.sql import DataFrame, SparkSession
from callmart.sources.store import Store
from callmart.sources.tables import Sources
