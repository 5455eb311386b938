"""Tests for request log audit reports. All logs, including malformed paths and bodies, are synthetic."""

import itertools
import json
import random
from collections import defaultdict
from datetime import timedelta

from bipush import push
from bipush.audit import calls, concurrency, deliveries, payloads
from bipush.audit.log import explode_body_rows, count_body_rows
from bipush.audit.resend import find_failed_batches, resend_batches
from bipush.sources.tables import create_local_table
from tests.helpers import BASE_TIME, TABLES_SCHEMA, accepted, at, collect_tuples

ROWS_PATH = "/datasets/d/tables/T/rows"
LOG_SCHEMA = """
    request_id bigint, run_id bigint, task_no int, attempt int, batch_no int, sent_at timestamp,
    duration_ms int, http_method string, url_path string, status int, status_text string,
    response_type string, response_body string, body string
"""
_ids = itertools.count(1)


def request(
    request_line=f"POST {ROWS_PATH}",
    *,
    batch=(1, 0, 0),
    sent=BASE_TIME,
    ms=1,
    status=200,
    answer=(None, None, None),
    body=None,
):
    run_id, task_no, batch_no = batch
    method, path = request_line.split(" ", 1)
    return (
        next(_ids),
        run_id,
        task_no,
        0,
        batch_no,
        sent,
        ms,
        method,
        path,
        status,
        *answer,
        body,
    )


def make_request_log(spark, requests):
    """Build a request log in which every request appears twice."""
    return create_local_table(spark, list(requests) * 2, LOG_SCHEMA)


def body(n_rows):
    return json.dumps({"rows": [{"n": n} for n in range(n_rows)]})


def test_parses_only_well_formed_bodies(spark):
    expected_counts = {
        '{"rows":[]}': 0,
        ' {"more":[1],"rows":[{},\n{"a":{"rows":[1]},"a":2}]} ': 2,
        **dict.fromkeys([None, "", "{}", "null", '[{"rows":[{}]}]', '{"Rows":[{}]}']),
        **dict.fromkeys(
            ['{"rows":null}', '{"rows":{}}', '{"rows":"[{}]"}', '{"rows":""}']
        ),
        **dict.fromkeys(
            f'{{"rows":[{{}},{invalid_row}]}}'
            for invalid_row in ("null", "1", '""', "[]", "[{}]")
        ),
        **dict.fromkeys(['{"rows":[{}]', '{"rows":[{}]}}', '{"rows":[{"a":NaN}]}']),
        '{"rows":[{"a":"\\x"}]}': None,
    }
    bodies_df = create_local_table(
        spark, [(text, text) for text in expected_counts], "text string, body string"
    )
    assert (
        dict(collect_tuples(bodies_df.select("text", count_body_rows())))
        == expected_counts
    )
    exploded_counts = dict(
        collect_tuples(explode_body_rows(bodies_df).groupBy("text").count())
    )
    assert exploded_counts == {
        text: n_rows for text, n_rows in expected_counts.items() if n_rows
    }


def test_classifies_requests_by_method_and_path(spark):
    unclassified = ("other", None, None, None, None)
    expected = {
        "GET /groups": ("list_groups", None, None, None, None),
        "GET /groups/datasets/datasets": (
            "list_datasets",
            "datasets",
            None,
            None,
            None,
        ),
        "POST /datasets?retentionPolicy=a=b": (
            "create_dataset",
            None,
            None,
            None,
            "a=b",
        ),
        "GET /groups/g%20/datasets/d/tables": ("list_tables", "g%20", "d", None, None),
        "PUT /datasets/d/tables/rows": ("update_schema", None, "d", "rows", None),
        "POST /datasets/d/tables/A%2B+%c3%b6%2F/rows": (
            "add_rows",
            None,
            "d",
            "A+ ö/",
            None,
        ),
        "DELETE /datasets/d/tables/%EF%BF%BD/rows": (
            "clear_rows",
            None,
            "d",
            "�",
            None,
        ),
        **{
            f"POST /datasets/d/tables/{malformed}/rows": (
                "add_rows",
                None,
                "d",
                None,
                None,
            )
            for malformed in ("100%", "%+1", "%zz", "%FF", "%C3")
        },
        **dict.fromkeys(
            ["get /groups", "GET /groups/", "GET /groups\n", f"GET {ROWS_PATH}"],
            unclassified,
        ),
        **dict.fromkeys(
            ["POST /datasets?retentionPolicy=", f"POST /v1{ROWS_PATH}"], unclassified
        ),
        **dict.fromkeys(
            [f"POST /groups/{ROWS_PATH}", "GET /groups/g/groups"], unclassified
        ),
    }
    requests = [request(request_line, status=None) for request_line in expected]
    actual = sorted(collect_tuples(calls.classified(make_request_log(spark, requests))))
    assert [row[1:] for row in actual] == [
        (*fields, False) for fields in expected.values()
    ]


def test_extracts_error_messages(spark):
    error_body = '{"error":{"message":"n\\u00f6"}}'
    json_content_type = "application/json; charset=utf-8"
    cases = [
        (None, ("Gone", json_content_type, error_body), "no answer"),
        (199, ("Odd", json_content_type, ""), "Odd"),
        (300, (None, None, None), None),
        (400, ("Bad", json_content_type, error_body), "nö"),
        (401, ("Bad", "Application/JSON", error_body), error_body),
        (402, ("Bad", json_content_type, error_body + "}"), error_body + "}"),
        (
            403,
            ("Bad", json_content_type, '{"error":{"message":7}}'),
            '{"error":{"message":7}}',
        ),
        (404, ("Bad", json_content_type, '{"error":{"message":""}}'), ""),
    ]
    requests = [
        request(status=status, answer=response) for status, response, _ in cases
    ]
    summary_df = calls.summarize_errors(
        make_request_log(spark, [*requests, request(status=299)])
    )
    assert set(collect_tuples(summary_df)) == {
        (status, text, 1, 1, BASE_TIME, BASE_TIME) for status, _, text in cases
    }


def test_hourly_concurrency_matches_brute_force_comparison(spark):
    rng = random.Random(2)
    boundaries = [
        at(days=1),
        at(days=1, hours=1),
        at(days=2, minutes=7),
        at(days=-19783),
    ]
    intervals = [
        (
            rng.choice([1, 1, 2, 3]),
            rng.choice(boundaries) + timedelta(seconds=rng.randrange(-70, 70)),
            rng.choice([0, 0, 1, 1000, 1000, 2000, 9000, 30_000]),
        )
        for _ in range(500)
    ]
    intervals += [
        (1, at(hours=23), 2**31 - 1),
        (2, at(hours=23), 3_600_000),
        (9, at(days=90), 0),
    ]
    concurrency_by_hour = defaultdict(list)
    for i, (run_id, start, _) in enumerate(intervals):
        concurrent_run_ids = [
            other_run_id
            for j, (other_run_id, other_start, ms) in enumerate(intervals)
            if j != i
            and other_start <= start < other_start + timedelta(milliseconds=ms)
        ]
        concurrency_by_hour[start.replace(minute=0, second=0)].append(
            (1 + len(concurrent_run_ids), 1 + concurrent_run_ids.count(run_id))
        )
    expected = {
        (
            hour,
            len(counts),
            *map(max, zip(*counts)),
            sum(n_in_flight > 5 for n_in_flight, _ in counts),
        )
        for hour, counts in concurrency_by_hour.items()
    }
    log_df = make_request_log(
        spark,
        [
            request(batch=(run_id, 0, 0), sent=sent, ms=ms)
            for run_id, sent, ms in intervals
        ],
    )
    assert (
        set(collect_tuples(concurrency.compute_hourly_concurrency(log_df))) == expected
    )


def test_summarizes_runs_and_finds_duplicate_batches(spark):
    first_request = request(batch=(1, None, None), body=body(3))
    log_df = make_request_log(
        spark,
        [
            first_request,
            request(batch=(1, None, None), body=body(2)),
            request(batch=(1, None, None), sent=at(seconds=1), body="cut off"),
            request("GET /groups", batch=(1, None, None)),
            request(f"DELETE {ROWS_PATH}", batch=(2, None, None)),
            request(batch=(2, 0, 0), body=body(1)),
            request(batch=(2, 0, 1), status=413, body=body(10_001)),
            request(batch=(3, 0, 0), status=None),
            request(f"DELETE {ROWS_PATH}", batch=(4, None, None), status=500),
        ],
    )
    assert sorted(collect_tuples(deliveries.summarize_runs(log_df))) == [
        (1, 4, False, 1, 0, 5, 0, "complete"),
        (2, 3, True, 2, 1, 1, 1, "partial"),
        (3, 1, False, 1, 1, 0, 0, "failed"),
        (4, 1, False, 0, 0, 0, 0, "no_rows"),
    ]
    assert collect_tuples(deliveries.find_duplicate_batches(log_df)) == [
        (1, None, None, 3, first_request[0], ROWS_PATH, 2)
    ]


def test_freshness_counts_only_loads_after_last_clear(spark):
    plus_encoded_path = "/datasets/d/tables/My+T/rows"
    percent_encoded_path = "/groups/g/datasets/d/tables/My%20T/rows"
    log_df = make_request_log(
        spark,
        [
            request(f"DELETE {plus_encoded_path}", sent=at(hours=1)),
            request(f"POST {plus_encoded_path}", sent=at(hours=1), body=body(9)),
            request(f"POST {percent_encoded_path}", sent=at(hours=2), body=body(2)),
            request(f"POST {plus_encoded_path}", sent=at(hours=3)),
            request(f"DELETE {plus_encoded_path}", sent=at(hours=4), status=500),
            request(body=body(1)),
        ],
    )
    tables_df = create_local_table(
        spark, [("d", "My T", []), ("d", "t", [])], TABLES_SCHEMA
    )
    assert set(
        collect_tuples(deliveries.compute_table_freshness(log_df, tables_df))
    ) == {
        ("d", "My T", at(hours=1), at(hours=3), 2, 2, 1),
        ("d", "t", None, None, 0, 0, 0),
    }


def test_finds_schema_violations(spark):
    column_types = {
        "i": "INT64",
        "d": "double",
        "s": "String",
        "b": "Boolean",
        "t": "DateTime",
    }
    columns = [
        {"name": name, "data_type": data_type}
        for name, data_type in column_types.items()
    ]
    valid_row = {"i": -(2**63), "d": 1, "s": "", "b": False, "t": "2024-03-10 02:30:00"}
    invalid_values = {
        "i": [1.0, 2**63, "1"],
        "d": ["1.5", True],
        "s": [1, ["x"]],
        "b": ["true", 0],
        "t": [
            1,
            "2023-02-29 00:00:00",
            "2024-03-01 24:00:00",
            "2024-03-01T00:00:00",
            "2024-03-01",
        ],
    }
    rows = [valid_row, dict.fromkeys(valid_row)]
    rows += [
        {**valid_row, name: value}
        for name, values in invalid_values.items()
        for value in values
    ]
    renamed_row = {name.replace("i", "I"): value for name, value in valid_row.items()}
    bodies = [
        json.dumps({"rows": batch_rows})
        for batch_rows in (rows + [renamed_row], [renamed_row] * 130, [{}, 1])
    ]
    log_df = make_request_log(
        spark, [request(status=400, body=text) for text in bodies]
    )

    violations_df = payloads.find_schema_violations(
        log_df, create_local_table(spark, [("d", "T", columns)], TABLES_SCHEMA)
    )
    assert set(collect_tuples(violations_df.drop("dataset_id", "table_name"))) == {
        ("I", "undeclared", 131, 2),
        ("i", "missing", 131, 2),
        *(
            (name, "wrong_type", len(values), 1)
            for name, values in invalid_values.items()
        ),
    }


def test_schema_validation_handles_null_empty_and_duplicate_inputs(spark):
    columns = [{"name": "n", "data_type": "Int64"}]
    untyped_columns = [{"name": "n", "data_type": None}]
    schemas = {"T": columns, "Bare": [], "Unknown": None, "Untyped": untyped_columns}
    catalog = [("d", name, schema) for name, schema in schemas.items()]
    catalog += [("d", "T", columns), (None, "T", columns), ("d", None, columns)]
    edge_case_body = '{"rows":[{},{"n":null},{"n":"x","n":1},{"n":1,"n":"x"},{"n":1,"":null,"":null}]}'
    requests = [
        request(f"POST /datasets/d/tables/{name}/rows", body=text)
        for name in [*schemas, "%zz"]
        for text in (edge_case_body, None, "", body(0))
    ]

    tables_df = create_local_table(spark, catalog, TABLES_SCHEMA)
    violations_df = payloads.find_schema_violations(
        make_request_log(spark, requests), tables_df
    )
    assert sorted(collect_tuples(violations_df.drop("dataset_id"))) == [
        ("Bare", "", "undeclared", 1, 1),
        ("Bare", "n", "undeclared", 4, 1),
        ("T", "", "undeclared", 1, 1),
        ("T", "n", "missing", 1, 1),
        ("T", "n", "wrong_type", 1, 1),
        ("Untyped", "", "undeclared", 1, 1),
        ("Untyped", "n", "undeclared", 5, 1),
    ]
    assert (
        collect_tuples(
            payloads.find_schema_violations(make_request_log(spark, []), tables_df)
        )
        == []
    )


def test_schema_validation_counts_each_request_once_regardless_of_invalid_row_positions(
    spark,
):
    def make_request_with_violations(request_id, *positions):
        rows = [
            {"extra": 1} if position in positions else {} for position in range(200)
        ]
        return request_id, *request(body=json.dumps({"rows": rows}))[1:]

    requests = [
        make_request_with_violations(1, 0),
        make_request_with_violations(2, 63, 64),
        make_request_with_violations(3, 70, 199),
        make_request_with_violations(4),
    ]
    requests += [
        make_request_with_violations(5, 1, 130),
        make_request_with_violations(5, 130, 131),
        make_request_with_violations(None, 2, 100),
    ]
    tables_df = create_local_table(spark, [("d", "T", [])], TABLES_SCHEMA)
    violations_df = payloads.find_schema_violations(
        make_request_log(spark, requests), tables_df
    )
    assert collect_tuples(violations_df) == [("d", "T", "extra", "undeclared", 10, 4)]


def test_resend_delivers_and_resolves_retryable_batches(spark, service):
    high_precision_body = '{"rows":[{"n": 0.10000000000000000001}]}'
    cleared_path = "/datasets/d/tables/My+T/rows"
    requests = [
        request(batch=(1, 0, 0), status=500, body=body(1), sent=at(hours=1)),
        request(batch=(1, 0, 0), body=body(1)),
        request(batch=(2, 0, 0), status=500, body=body(1)),
        request(batch=(2, 0, 0), status=404, body=body(1)),
        request(f"POST {cleared_path}", batch=(3, 0, 0), status=500, body=body(1)),
        request(
            f"DELETE {cleared_path.replace('+', '%20')}",
            batch=(9, None, None),
            sent=at(seconds=1),
        ),
        request(batch=(4, 0, 0), status=500, body=body(1)[:-1]),
        request(batch=(5, None, None), status=None, body=high_precision_body),
        request(batch=(6, 0, 0), status=413, body=body(5)),
        request(batch=(7, 0, 0), status=500, body=body(0)),
    ]
    log_df = make_request_log(spark, requests)
    failed_df = find_failed_batches(log_df)
    expected_actions = {2: "rejected", 3: "superseded", 4: "unreadable"}
    expected_actions |= dict.fromkeys([5, 6, 7], "resent")
    assert (
        dict(collect_tuples(failed_df.select("run_id", "action"))) == expected_actions
    )

    assert resend_batches(failed_df, service.with_settings(batch_size=2))[:2] == (6, 4)
    batches = [r["body"]["rows"] for r in accepted(service, "rows") if r["run_id"] == 6]
    assert [[row["n"] for row in batch] for batch in batches] == [[0, 1], [2, 3], [4]]
    journal_df = service.journal.request_log(spark)
    assert collect_tuples(
        journal_df.filter("run_id = 5").select("url_path", "body")
    ) == [(ROWS_PATH, high_precision_body)]
    assert {
        row.run_id
        for row in find_failed_batches(log_df.unionByName(journal_df)).collect()
    } == {2, 3, 4, 7}


def test_splitting_oversized_body_preserves_rows_byte_for_byte(spark, service):
    row_template = r'{ "n":%d, "x":12345678901234567890.123456789, "y":[1e400, -0.0], "s":"},{éé\""}'
    rows = [row_template % n for n in range(10_001)]
    logged_body = (
        ' {"rows":[{}], "note":"\\"rows\\":[", "rows" : [\n'
        + " ,\n".join(rows)
        + "\n] } "
    )
    resend_batches(
        find_failed_batches(
            make_request_log(spark, [request(status=413, body=logged_body)])
        ),
        service,
    )
    sent_bodies = collect_tuples(
        service.journal.request_log(spark).orderBy("sent_at").select("body")
    )
    batches = rows[:10_000], rows[10_000:]
    assert sent_bodies == [('{"rows":[' + ",".join(batch) + "]}",) for batch in batches]


def test_journal_can_be_audited_as_request_log(spark, service):
    push(spark.range(1), "D", "T", service=service)
    receipt = push(
        spark.range(0, 25, 1, 1), "D", "T", "overwrite", batch_size=10, service=service
    )
    summary_df = deliveries.summarize_runs(service.journal.request_log(spark)).drop(
        "n_requests"
    )
    assert (receipt.run_id, True, 3, 0, 25, 0, "complete") in collect_tuples(summary_df)
