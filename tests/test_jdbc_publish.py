import datetime as dt
import uuid

from pyspark.sql import functions as F

from ledgerline.sources import  publish

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
UTC = dt.timezone.utc


def test_publishing_replaces_one_target_only(spark, tmp_path):
    targets = {"dev": str(tmp_path / "dev"), "prod": str(tmp_path / "prod")}
    old = spark.range(3).withColumn("v", F.lit("old"))
    new = spark.range(5).withColumn("v", F.lit("new"))
    publish.publish_table(old, "products", "prod", targets)
    publish.publish_table(new, "products", "dev", targets)
    publish.publish_table(new, "products", "dev", targets)
    assert sorted(publish.read_published(spark, "products", "dev", targets).collect()) == sorted(new.collect())
    assert sorted(publish.read_published(spark, "products", "prod", targets).collect()) == sorted(old.collect())
