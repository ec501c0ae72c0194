"""Queries without reference SQL, checked against plain-Python computations over the same rows."""

import collections

import pandas as pd
from pyspark.sql import functions as F

from data_folders import data_dir
from toastline.functions.text import normalize_name_text
from toastline.plans import analysis
from toastline.sources.raw import read_raw


def test_customer_name_duplicates(spark):
    for data in ("sf0.01", "odd"):
        root = data_dir(data)
        rows = read_raw(spark, root, "raw_customers").toPandas()
        ids, spellings = collections.defaultdict(set), collections.defaultdict(set)
        for cid, name in zip(rows["id"], rows["name"]):
            if cid is None or name is None or pd.isna(cid) or pd.isna(name):
                continue
            norm = normalize_name_text(name)
            if norm:
                ids[norm].add(cid)
                spellings[norm].add(name)
        expected = {n: (len(ids[n]), len(spellings[n])) for n in ids if len(ids[n]) >= 2}
        got = {r.normalized_name: (r.n_ids, r.n_spellings)
               for r in analysis.customer_name_duplicates(spark, root).collect()}
        assert got == expected
