"""Reports of the text and vector operators over a tables folder.

Each function takes (spark, tables_dir) and applies one operator to a whole
table: ``documents``, ``pages`` or ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrate.llm.block_names import exact_copies
from millrate.llm.mixing import mix_sources
from millrate.llm.packing import pack_documents
from millrate.llm.pivot_search import top_k
from millrate.llm.repeated_passages import without_repeats
from millrate.llm.secrets import SecretRule, secret_spans
from millrate.llm.similar_texts import similar_groups
from millrate.llm.source_audit import compare_sources
from millrate.llm.tokens import vocabulary_path
from millrate.llm.toxicity import fit_toxicity
from millrate.llm.url_rules import ALLOW, BLOCK, host_word_rule, judge_urls, prefix_rule
from millrate.tables import load

SITE_RULES = [
    prefix_rule(ALLOW, "org", "/"),
    prefix_rule(BLOCK, "example.org", "/es/"),
    prefix_rule(BLOCK, "example.org", "/en/1"),
    prefix_rule(ALLOW, "com", "/fr/"),
    prefix_rule(BLOCK, "com", "/de/"),
]
#: Words of host names that a text corpus leaves out unless a site rule allows them.
BLOCKED_HOST_WORDS = ["adult", "casino", "poker", "porn", "xxx"]

#: No source is read more than this many times as often as the largest one.
MOST_REPEATS = 2.0

BASE_SECRETS = [
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", least=16),
    # Whole runs, as with [0-9a-f]+ and a least length of 32, without a match object for each short run.
    SecretRule("hex", "[0-9a-f]{32,}"),
]
#: Credentials with a fixed mark: private keys, signed web tokens, and keys of common code and chat services.
MARKED_SECRETS = [
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("code_host", "gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_app", "xox[abprs]-[A-Za-z0-9-]{10,}"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may enter the corpus, by the site rules and the blocked host words."""
    rules = SITE_RULES + [host_word_rule(BLOCK, word) for word in BLOCKED_HOST_WORDS]
    return judge_urls(load(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of identical texts and the one that stays."""
    return exact_copies(spark, load(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials, with counts and a digest of the three base kinds."""
    found = load(spark, tables_dir, "documents").select(
        "doc_id", secret_spans(F.col("text"), BASE_SECRETS + MARKED_SECRETS).alias("found")
    )
    base = [r.kind for r in BASE_SECRETS]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    of_base = F.filter("found", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id", *map(count, base), F.sha2(listed(of_base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all other vectors."""
    return top_k(spark, load(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def _held_out(doc_id):
    """A fifth of the documents, whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, by a model that never sees the labels of the held-out fifth."""
    docs = load(spark, tables_dir, "documents")
    model = fit_toxicity(docs, load(spark, tables_dir, "labels").where(~_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in mixed order, small sources repeated within the limit."""
    return mix_sources(spark, load(spark, tables_dir, "documents"), most_repeats=MOST_REPEATS)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack_documents(spark, load(spark, tables_dir, "documents"), vocabulary_path())


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 85 of 100 four-word shingles."""
    return similar_groups(spark, load(spark, tables_dir, "documents"), width=4, percent=85)


def removed_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 100 bytes that occurred before, and a digest of the rest."""
    return without_repeats(spark, load(spark, tables_dir, "documents")).drop("kept_text")


SOURCE_DIFFERENCES_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
w AS (SELECT id, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
             '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
k AS (SELECT lang, term, count(*) AS lang_n FROM w GROUP BY lang, term HAVING count(DISTINCT id) >= 30),
v AS (SELECT lang, count(*) AS v, sum(lang_n) AS lang_total FROM k GROUP BY lang),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS n FROM w GROUP BY ALL),
f AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, k.lang_n, v.v, v.lang_total,
             sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, g.source) AS total
      FROM g JOIN k USING (lang) JOIN v USING (lang) LEFT JOIN c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
p AS (SELECT lang, source, term, n, 1 + (1000000000 * (n + 5)::HUGEINT) // (total + 5 * v)::HUGEINT AS p,
             1 + (1000000000 * (lang_n + 5)::HUGEINT) // (lang_total + 5 * v)::HUGEINT AS q FROM f),
r AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, 0 AS value FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
      WHERE a.lang NOT IN (SELECT lang FROM v)
      UNION ALL
      SELECT a.lang, a.source, 'pair', b.source, sum(abs(a.p - b.p)) FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
      GROUP BY a.lang, a.source, b.source
      UNION ALL
      SELECT lang, source, 'term', term, p - q FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM r QUALIFY part = 'pair' OR rank <= 50
"""


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the 50 words that mark each source most."""
    return compare_sources(spark, load(spark, tables_dir, "documents"))
