"""Small synthetic tables with nulls, duplicates, extreme values and hot keys."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import at

_SENTIMENT_WORDS = {"negative": "awful", "neutral": "okay", "positive": "SPLENDID"}
_FILLER = ["the", "é", "😀", "line\nbreak", '"quoted"', "#tag"]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(8)
    sentiments = {post_id: rng.choice(list(_SENTIMENT_WORDS)) for post_id in range(900)}
    posts = [
        _make_post(post_id, sentiment, rng) for post_id, sentiment in sentiments.items()
    ]
    redelivered_posts = [
        {**post, "received_at": at(days=15), "text": None} for post in posts[:40]
    ]
    labels = [
        {"post_id": post_id, "sentiment": sentiment}
        for post_id, sentiment in sentiments.items()
    ]
    requests = [_make_request(request_id, rng) for request_id in range(3000)]
    prices = [None, math.nan, -math.inf, 0.1, 1e300]
    tables = {
        "posts": posts + redelivered_posts + posts[:1] * 450,
        "post_labels": [*labels[100:], {"post_id": -1, "sentiment": "neutral"}],
        "request_log": requests + requests[:1] * 1500,
        "lineitem": [
            {"price": price, "note": note} for price in prices for note in _FILLER
        ],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")


def _make_post(post_id: int, sentiment: str, rng: random.Random) -> dict:
    words = [
        *rng.choices(_FILLER, k=rng.choice([3, 3, 2000])),
        _SENTIMENT_WORDS[sentiment],
    ]
    tags = rng.choices(["Hot", "HOT", "", "İ", "ΟΔΟΣ", None, f"rare{post_id}"], k=3)
    created_at = at(days=rng.uniform(0, 14))
    return {
        "post_id": post_id,
        "user_id": rng.choice([0, -(2**63), post_id, post_id]),
        "created_at": created_at,
        "received_at": created_at,
        "text": rng.choice([None, "", *[" ".join(words)] * 10]),
        "hashtags": rng.choice([None, [], [None], [{"text": tag} for tag in tags]]),
    }


def _make_request(request_id: int, rng: random.Random) -> dict:
    return {
        "request_id": request_id,
        "sent_at": at(days=1, microseconds=rng.choice([-1, 0])),
        "http_method": "" if request_id == 1 else rng.choice(["POST", "POST", "post"]),
        "duration_ms": rng.choice([0, 29_999, 30_000, 2**31 - 1, *[request_id] * 40]),
    }
