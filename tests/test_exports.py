"""The flagship export: one CSV file, the published header, rows in id order."""

import csv
import glob
import os

import pytest

from tessera.plans import qa


def test_answer_counts_export_is_one_sorted_file(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    rows = qa.answers_per_question(spark, folder, out=scratch)
    files = glob.glob(os.path.join(scratch, "*.csv"))
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as handle:
        lines = list(csv.reader(handle))
    assert lines[0] == ["Id", "Number of answers"]
    ids = [int(r[0]) for r in lines[1:]]
    assert ids == sorted(ids)
    returned = {r.Id: r.number_of_answers for r in rows.collect()}
    assert returned == {int(a): int(b) for a, b in lines[1:]}
    assert len(returned) == len(ids)
    read_back = qa.read_answer_counts(spark, scratch, pattern="*.csv")
    assert read_back.columns == ["Id", "number_of_answers"]
    assert {r.Id: r.number_of_answers for r in read_back.collect()} == returned
