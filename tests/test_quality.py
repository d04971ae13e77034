"""Raw-table validation: counts, repeats, schema check and failures."""

import pytest

from tidemark.operators.quality import validate_tables
from tidemark.schemas import MESSAGES, PEOPLE
from tidemark.sources.files import MissingColumnsError


def test_profile_counts(spark):
    messages = spark.createDataFrame([(1, 11), (1, 11), (2, None), (None, 12), (None, 12), (3, 13), (3, 14)], MESSAGES)
    row = validate_tables({"messages": messages}, {"messages": MESSAGES}).collect()[0]
    assert tuple(row) == ("messages", 7, 5, 2, 2, True)


def test_schema_mismatch_and_failures(spark):
    wrong_type = spark.createDataFrame([(1, "a", "30", 2)], "id bigint, name string, age string, friends int")
    row = validate_tables({"people": wrong_type}, {"people": PEOPLE}).collect()[0]
    assert row.schema_ok is False and row.rows == 1
    with pytest.raises(MissingColumnsError):
        validate_tables({}, {"people": PEOPLE})
    with pytest.raises(MissingColumnsError):
        validate_tables({"people": wrong_type.drop("friends")}, {"people": PEOPLE})


def test_empty_table(spark):
    row = validate_tables({"messages": spark.createDataFrame([], MESSAGES)}, {"messages": MESSAGES}).collect()[0]
    assert tuple(row) == ("messages", 0, 0, 0, 0, True)
