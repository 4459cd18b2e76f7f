"""CSV feeds whose files differ. All rows are made up here."""

from __future__ import annotations

import gzip

from gridmart.operators.ingest import FIXED_LOADED_AT
from gridmart.plans import landing
from gridmart.sources import Warehouse, read_csv, read_raw_tables
from gridmart.schemas import RAW_STORES

STORES = "store_id,name,city,province\nS00001,\"A \"\"big\"\", old\nstore\",Éden,Gauteng\n"


def test_columns_bind_by_the_header_of_each_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(STORES)
    (tmp_path / "b.csv").write_text("﻿province,name,extra,store_id,city\nNA,null,1,007,  Town \n")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"name,city,store_id,province\nNone,x,s2,\"\"\n"))
    (tmp_path / "empty.csv").write_text("")
    found = read_csv(spark, str(tmp_path), RAW_STORES, multi_line=True)
    assert found.columns == ["store_id", "name", "city", "province"]
    assert sorted(map(tuple, found.collect())) == [
        ("007", None, "  Town ", None), ("S00001", 'A "big", old\nstore', "Éden", "Gauteng"), ("s2", None, "x", None)]


def test_a_file_without_a_required_column_fails_its_dataset_only(spark, tmp_path):
    folder = tmp_path / "feeds" / "raw_stores.csv"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text(STORES)
    (folder / "b.csv").write_text("name,city\nx,y\n")
    (tmp_path / "feeds" / "raw_products.csv").write_text("category,product_id,name,cost,price\nFood,P1,x,1,2\n")
    run = landing.land_raw_datasets(read_raw_tables(spark, str(tmp_path / "feeds"), "csv"), Warehouse(spark, str(tmp_path / "wh")), FIXED_LOADED_AT)
    assert {o.dataset: o.status for o in run.outcomes} == {"sales": "FAILED", "products": "SUCCESS", "stores": "FAILED", "loadshedding": "FAILED"}
    assert "store_id" in next(o.error for o in run.outcomes if o.dataset == "stores")
