"""Report documents as single files, written and read back by tasks."""

import json
import os

import pytest
from limbstat.plans import reports
from limbstat.sources.report_files import read_documents, write_documents

TEXTS = ["[]", '[{"a":"\\"quoted\\"\\n"}]', "[1]" + " " * 100_000, "é日本"]


def keyed(spark, *keys):
    return spark.createDataFrame([(k, TEXTS[n % len(TEXTS)]) for n, k in enumerate(keys)], "cache_key string, body string")


def test_documents_come_back_exactly(spark, tmp_path):
    keys = ["reports/a@x/1.json", "reports/_b@x/1.json", "reports/.c d%20@x/1.json", "reports/é..@x/1.json"]
    root, documents = str(tmp_path / "store"), keyed(spark, *keys).repartition(3)
    for _ in range(2):
        assert sorted(r[0] for r in write_documents(documents, root).collect()) == sorted(keys)
        found = [os.path.relpath(os.path.join(f, name), root) for f, _, names in os.walk(root) for name in names]
        assert sorted(found) == sorted(keys)
    for address in (root, f"file:{root}", f"file://{root}/"):
        asked = documents.select("cache_key").union(spark.createDataFrame([("reports/none/1.json",)], "k string"))
        assert dict(read_documents(asked, address).collect()) == dict(documents.collect()) | {"reports/none/1.json": None}
