"""Messages and quarantine tables that queries write hold what the queries return."""

import glob
import os

from conftest import data_dir
from frames import rows_of_spark
from rillet.plans import topic_reports as R
from rillet.runtime import shared_folder


def newest(spark, label):
    """The run folder of ``label`` that was made last."""
    root = shared_folder(spark).removeprefix("file:")
    return max(glob.glob(f"{root}/rillet/{label}-*"), key=lambda path: os.stat(path).st_mtime_ns)


def test_payments_are_published_one_per_line(spark):
    sent = R.payments_publish(spark, data_dir("odd"))
    topic = spark.read.text(f"{newest(spark, 'payments-publish')}/topics/payments")
    assert sent.count() > 0
    assert rows_of_spark(topic) == rows_of_spark(sent.select("value"))
