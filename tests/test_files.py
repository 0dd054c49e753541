"""Models on labelled CSV files: columns in any order, missing columns, and the same results as on the tables."""

from __future__ import annotations

import pytest

from shelfwise.plans import training
from shelfwise.plans.common import clean_table
from shelfwise.plans.files import evaluate_files, train_and_test_files
from shelfwise.sources.csv import write_csv
from shelfwise.sources.models import load_model


@pytest.fixture(scope="module")
def written(spark, sf01, tmp_path_factory):
    folder = tmp_path_factory.mktemp("files")
    tables = {name: spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("book_ratings", "test_ratings")}
    layouts = {
        "train": tables["book_ratings"].select("should_read", "isbn", "book_rating", "book_title", "book_author"),
        "shuffled": tables["book_ratings"].select("book_author", "book_title", "should_read", "user_id", "book_rating"),
        "test": tables["test_ratings"],
        "titles": tables["test_ratings"].select("should_read", "book_title"),
        "untitled": tables["test_ratings"].drop("book_title"),
    }
    for name, table in layouts.items():
        write_csv(table, str(folder / name))
    return {name: str(folder / name) for name in layouts}


def test_training_on_files(spark, sf01, written, tmp_path):
    settings = {"gbt": {"max_iter": 2, "max_depth": 2, "step_size": 0.3}}
    results = []
    for train in ("train", "shuffled"):
        (row,) = train_and_test_files(spark, written[train], written["test"], str(tmp_path / train), settings).collect()
        assert row.train_rows == clean_table(spark, sf01).count()
        assert row.test_rows == clean_table(spark, sf01, "test_ratings").count() == row.tn + row.fp + row.fn + row.tp
        results.append(row)
    assert results[0] == results[1]
    assert load_model(str(tmp_path / "train" / "gbt")).transform(spark.createDataFrame([("A title",)], "book_title string")).count() == 1
    with pytest.raises(ValueError, match="book_author, book_rating"):
        train_and_test_files(spark, written["train"], written["titles"], str(tmp_path / "none"), settings)


def test_evaluating_files(spark, sf01, written):
    files = {name: written[name] for name in ("test", "titles", "untitled")}
    found = {(r.file, r.model): r for r in evaluate_files(spark, sf01, files).collect()}
    assert len(found) == 6
    for model, job in (("rf", training.rf_evaluate), ("gbt", training.gbt_evaluate)):
        assert found["test", model][4:] == job(spark, sf01).first()
        titles = found["titles", model]
        assert titles.missing_column is None and titles.test_rows > found["test", model].test_rows
        assert found["untitled", model].missing_column == "book_title" and set(found["untitled", model][3:]) == {None}
