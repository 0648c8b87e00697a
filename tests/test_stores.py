import os
import uuid

import pytest
from centwise.session import work_dir
from centwise.sources import tables as t

from helpers import  at, day


def _inputs(spark, folder):
    return (
        t.master_record(spark, folder),
        t.uploads(spark, folder),
        t.statement_lines(spark, folder),
        t.accounts(spark, folder),
    )


def test_command_line_ingest_and_query(spark, sf0001):
    from centwise.__main__ import main

    root = f"{work_dir(spark)}/cli-{uuid.uuid4().hex}"
    code = main(
        ["ingest", "--inputs", sf0001, "--ledger", f"{root}/ledger", "--registry", f"{root}/registry",
         "--quarantine", f"{root}/quarantine", "--run-id", "1-cli"]
    )
    assert code == 0
    assert spark.read.parquet(f"{root}/ledger").count() > 0
    assert main(["query", "daily_income", "--inputs", sf0001, "--output", f"{root}/income"]) == 0
    assert spark.read.parquet(f"{root}/income").columns == ["txn_date", "income_cents", "income"]
    assert main(["query", "no_such_query", "--inputs", sf0001, "--output", f"{root}/x"]) == 2


def test_command_line_cleans_csv_files(spark, tmp_path):
    from centwise.__main__ import main

    # Made-up exports: one good file, one that its date rejects.
    (tmp_path / "bank").mkdir()
    (tmp_path / "bank" / "good.csv").write_text('02/01/2024,-5.00,"Bread,\n""rye""",95.00\n', encoding="utf-8")
    (tmp_path / "bank" / "bad.csv").write_text("31/02/2024,-5.00,Bread,95.00\n", encoding="utf-8")
    (tmp_path / "files.csv").write_text("file_path,upload_id\ngood.csv,1\nbad.csv,2\n", encoding="utf-8")
    args = ["--statements", str(tmp_path / "bank"), "--files", str(tmp_path / "files.csv")]
    assert main(["clean", *args, "--quarantine", str(tmp_path / "q"), "--output", str(tmp_path / "rows")]) == 0
    got = spark.read.parquet(str(tmp_path / "rows")).collect()
    assert [(r.upload_id, r.amount_cents, r.description) for r in got] == [(1, -500, 'Bread,\n"rye"')]
