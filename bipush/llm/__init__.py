"""Operators that prepare a text corpus for training a language model.

They take documents with ``doc_id`` and ``text`` columns. Multi-step operators materialize
intermediate tables under ``spark.checkpoint.dir`` and therefore run eagerly. Nothing else in the
library depends on this package.
"""

from bipush.llm.bpe import decode_tokens, encode_texts
from bipush.llm.compact_windows import Similarity
from bipush.llm.decontamination import drop_contaminated, find_leaks
from bipush.llm.extraction import extract_articles
from bipush.llm.lexicon import Lexicon
from bipush.llm.license_texts import Template
from bipush.llm.licenses import LicenseScan, scan_licenses
from bipush.llm.line_rules import LineLimits, apply_line_rules
from bipush.llm.passages import remove_repeated_passages
from bipush.llm.qgrams import Tolerance
from bipush.llm.quality import score_quality, with_site
from bipush.llm.sharding import assign_shards, rendezvous_shard, write_shards
from bipush.llm.simhash import SimHash, drop_near_duplicates, find_near_duplicates
from bipush.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity

__all__ = [
    "Lexicon",
    "LicenseScan",
    "LineLimits",
    "SimHash",
    "Similarity",
    "Template",
    "Tolerance",
    "apply_line_rules",
    "assign_shards",
    "decode_tokens",
    "drop_contaminated",
    "drop_near_duplicates",
    "drop_toxic",
    "encode_texts",
    "extract_articles",
    "find_leaks",
    "find_near_duplicates",
    "learn_lexicon",
    "remove_repeated_passages",
    "rendezvous_shard",
    "scan_licenses",
    "score_quality",
    "score_toxicity",
    "with_site",
    "write_shards",
]
