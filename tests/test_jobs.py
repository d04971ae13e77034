"""File-based jobs on small inputs written by the tests."""

import os
from decimal import Decimal as D

import pytest

from tidemark.jobs.reports import (
    customer_spend_dataset_job,
    customer_spend_lines_job,
    friends_by_age_job,
    least_connected_job,
)
from tidemark.jobs.retweets import csv_to_avro_job, retweet_ranking_job
from tidemark.jobs.warehouse import warehouse_overview_job
from tidemark.schemas import MESSAGE_DIR, MESSAGES, RETWEETS, USER_DIR
from tidemark.sources.files import MissingColumnsError, read_avro, read_text_lines, write_avro


def put(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


POSITIONS_TXT = "1, W-1, P-1, 1528463098\n2, W-1, P-2, 1528463100\n3, W-2, P-3, 1528463110\n4, W-2  , P-4, 1528463111\n"
READINGS_TXT = ("1, 10.00, 1528463098\n1, 10.20, 1528463008\n2, 5.00, 1528463100\n3, 4.90, 1528463100\n"
                "3, 5.50, 1528463111\n3, 5.00, 1528463105\n4, 99.99, 1528463111\n4, 99.57, 1528463112\n"
                "4, abc, 1528463113\n")


def test_warehouse_overview_csv(spark, workdir):
    pos = put(f"{workdir}/in/positions.txt", POSITIONS_TXT)
    rd = put(f"{workdir}/in/readings.txt", READINGS_TXT)
    got = [(r.position_id, r.warehouse, r.amount) for r in
           warehouse_overview_job(spark, pos, rd, f"{workdir}/out").collect()]
    # The unparsable amount becomes null and, being newest, is position 4's current amount.
    assert got == [(1, "W-1", D("10.00")), (2, "W-1", D("5.00")), (3, "W-2", D("5.50")), (4, "W-2  ", None)]
    stats = spark.read.parquet(f"{workdir}/out/amount_stats").collect()
    assert len(stats) == 4
    with pytest.raises(FileNotFoundError):
        warehouse_overview_job(spark, pos, f"{workdir}/in/missing.txt", f"{workdir}/out2")
    assert not os.path.exists(f"{workdir}/out2")


def test_warehouse_overview_json(spark, workdir):
    pos = put(f"{workdir}/in/p.json", '{"position_id": 1, "warehouse": "W", "product": "P", "event_time": 1}\n'
                                       '{"position_id": 2, "warehouse": "W"}\n')
    rd = put(f"{workdir}/in/r.json", '{"position_id": 1, "amount": 2.5, "event_time": 3}\n'
                                      '{"position_id": 1, "amount": "abc", "event_time": 2}\n'
                                      '{"position_id": 2, "amount": 1.25, "event_time": null}\n')
    got = [(r.position_id, r.product, r.amount) for r in
           warehouse_overview_job(spark, pos, rd, f"{workdir}/out", fmt="json").collect()]
    assert got == [(1, "P", D("2.50")), (2, None, D("1.25"))]


USERS = [(1, "Robert", "Smith"), (3, "Alex", "Jones")]
TEXTS = [(11, "First user1 tweet"), (13, "First, \"quoted\"\nuser3 tweet"), (14, ""), (15, None)]
POSTS = [(1, 11), (3, 13), (1, 14), (3, 15)]
EDGES = [(1, 2, 11), (2, 3, 11), (3, 4, 11), (1, 2, 14), (2, 3, 14), (3, 1, 13), (3, 2, 13), (2, 4, 13),
         (3, 5, 15), (5, 4, 15), (None, 1, 15), (1, None, 14)]


def test_retweet_ranking_from_avro(spark, workdir):
    paths = {}
    for name, rows, schema in [("user_dir", USERS, USER_DIR), ("message_dir", TEXTS, MESSAGE_DIR),
                               ("messages", POSTS, MESSAGES), ("retweets", EDGES, RETWEETS)]:
        paths[name] = f"{workdir}/avro/{name}"
        write_avro(spark.createDataFrame(rows, schema), paths[name])
    got = [(r.user_id, r.message_id, r.total_number_retweets) for r in
           retweet_ranking_job(spark, paths, f"{workdir}/ranked").collect()]
    assert sorted(got) == [(1, 11, 2), (1, 14, 3), (3, 13, 3), (3, 15, 2)]
    assert [g[2] for g in got] == sorted((g[2] for g in got), reverse=True)
    broken = dict(paths, retweets=f"{workdir}/avro/absent")
    with pytest.raises(FileNotFoundError):
        retweet_ranking_job(spark, broken, f"{workdir}/ranked2")
    assert not os.path.exists(f"{workdir}/ranked2")


def test_csv_to_avro_round_trip_and_rerun(spark, workdir):
    # Made-up CSV inputs: quotes, commas, a line break, an empty string and a null.
    sources = {
        "user_dir": put(f"{workdir}/csv/u.csv", '1,Robert,Smith\n2,"Jo, Jr","O""Neil"\n3,,""\nx,Bad,Id\n'),
        "message_dir": put(f"{workdir}/csv/md.csv", '11,"two\nlines"\n12,""\n13,\n'),
        "messages": put(f"{workdir}/csv/m.csv", "1,11\n2,12\n2,12\n"),
        "retweets": put(f"{workdir}/csv/r.csv", "1,2,11\n1,,11\n"),
    }
    target = f"{workdir}/avro"
    first = {r.table: r.status for r in csv_to_avro_job(spark, sources, target).collect()}
    assert first == {name: "written" for name in sources}
    users = sorted(map(tuple, read_avro(spark, f"{target}/user_dir").collect()), key=str)
    assert users == sorted([(1, "Robert", "Smith"), (2, "Jo, Jr", 'O"Neil'), (3, None, ""), (None, "Bad", "Id")], key=str)
    texts = sorted(map(tuple, read_avro(spark, f"{target}/message_dir").collect()))
    assert texts == [(11, "two\nlines"), (12, ""), (13, None)]
    assert read_avro(spark, f"{target}/messages").count() == 3
    before = sorted(os.listdir(f"{target}/retweets"))
    second = {r.table: r.status for r in csv_to_avro_job(spark, sources, target).collect()}
    assert second == {name: "exists" for name in sources}
    assert sorted(os.listdir(f"{target}/retweets")) == before
    with pytest.raises(FileNotFoundError):
        csv_to_avro_job(spark, dict(sources, retweets=f"{workdir}/csv/none.csv"), f"{workdir}/avro2")
    assert not os.path.exists(f"{workdir}/avro2")


def test_customer_spend_lines_job(spark, workdir):
    # Made-up raw order lines, including a header, an empty line and bad fields.
    src = put(f"{workdir}/lines.txt", "customer_id,item_id,price\n2,7,0.10\n10,8,19.995\n\n2, 9, -0.20\n3,1,abc\n4,5\n")
    got = [tuple(r) for r in customer_spend_lines_job(spark, src, f"{workdir}/out").collect()]
    assert got == [(2, "Customer 2 spent -0.10 dollars"), (10, "Customer 10 spent 20.00 dollars")]
    report = [r.value for r in read_text_lines(spark, f"{workdir}/out/report").collect()]
    assert report == [g[1] for g in got]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{workdir}/out/unusable").collect())
    assert reasons == ["bad_customer", "bad_price", "empty", "too_few_fields"]


def test_customer_spend_dataset_job(spark, workdir):
    src = put(f"{workdir}/orders.csv", "2,7,0.10\n1,8,19.99\n2,9,0.20\n,1,5.00\n3,7,abc\n")
    got = [tuple(r) for r in customer_spend_dataset_job(spark, src, f"{workdir}/out").collect()]
    assert got == [(None, D("5.00"), "Customer of ID null has spent 5.00 dollars"),
                   (1, D("19.99"), "Customer of ID 1 has spent 19.99 dollars"),
                   (2, D("0.30"), "Customer of ID 2 has spent 0.30 dollars"),
                   (3, None, "Customer of ID 3 has spent null dollars")]


def test_friends_by_age_job(spark, workdir):
    src = put(f"{workdir}/people.csv", "ID,Name,AGE,friends\n0,Will,33,385\n1,Jean,33,2\n2,Hugh,55,221\n3,X,,7\n")
    got = {r.age: r.avg_friends for r in friends_by_age_job(spark, src).collect()}
    assert got == {33: 193.5, 55: 221.0, None: 7.0}
    bad = put(f"{workdir}/bad.csv", "id,name,age\n0,Will,33\n")
    with pytest.raises(MissingColumnsError):
        friends_by_age_job(spark, bad)


def test_least_connected_job(spark, workdir):
    names = put(f"{workdir}/names.txt", '1 "Captain One"\n2 "Two / Too"\n4 Four\n')
    adjacency = put(f"{workdir}/graph.txt", "1 2 3\n1 4\n2 1 1\n3\n4 1 \n\n")
    got = [(r.id, r.line) for r in least_connected_job(spark, names, adjacency, f"{workdir}/out", k=2).collect()]
    assert got == [(2, "Two / Too is in bottom 2 popular superheroes with 2 co-appearances.")]
