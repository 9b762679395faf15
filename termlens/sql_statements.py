"""DuckDB SQL that states what the corpus and model jobs return.

Tests run these over the same Parquet tables, registered as views under
their table names, and compare them with the Spark jobs of
:mod:`termlens.jobs`. They are specifications, written for clarity rather
than speed.
"""

from __future__ import annotations


def bucket_sql(term: str, num_features: int = 1 << 20) -> str:
    """DuckDB expression for the bucket of ``term``: Java String.hashCode modulo ``num_features``.

    Valid for a power-of-two feature count; supplementary characters count as
    two UTF-16 units.
    """
    d = num_features
    return (
        f"CASE WHEN {term} IS NULL THEN NULL WHEN {term} = '' THEN 0 ELSE CAST(list_reduce("
        f"list_transform(string_split({term}, ''), lambda c: unicode(c)::BIGINT), "
        f"lambda h, c: CASE WHEN c > 65535 THEN (h * 961 + (55296 + ((c - 65536) >> 10)) * 31 "
        f"+ (56320 + ((c - 65536) & 1023))) % {d} ELSE (h * 31 + c) % {d} END, 0::BIGINT) AS INTEGER) END"
    )


_DOCS = "docs AS (SELECT doc_id, batch_id, coalesce(text, '') AS text FROM corpus_docs)"
_PIECES = (
    "pieces AS (SELECT doc_id, unnest(range(len(l))) AS pos, unnest(l) AS token "
    "FROM (SELECT doc_id, string_split(lower(text), ' ') AS l FROM docs))"
)
_TOKENS = "toks AS (SELECT doc_id, pos, token FROM pieces WHERE length(token) > 2)"
_BUCKETS = f"b AS (SELECT doc_id, token, {bucket_sql('token')} AS idx FROM toks)"
_FREQ = (
    "n AS (SELECT count(*) AS n FROM docs), "
    "freq AS (SELECT idx, count(DISTINCT doc_id) AS df FROM b GROUP BY idx)"
)


def _model(window: str) -> str:
    return (
        f"WITH {_DOCS}, {_PIECES}, {_TOKENS}, {_BUCKETS}, {_FREQ}, "
        f"win AS ({window}), "
        "wc AS (SELECT idx, count(*) AS wtf FROM b WHERE doc_id IN (SELECT doc_id FROM win) GROUP BY idx) "
        "SELECT wc.idx, ln((n.n + 1)::DOUBLE / (freq.df + 1)) * wtf AS weight "
        "FROM wc JOIN freq USING (idx) CROSS JOIN n"
    )


LOWERCASE_SQL = "SELECT doc_id, lower(coalesce(text, '')) AS text FROM corpus_docs"

SPLIT_TOKENS_SQL = f"WITH {_DOCS}, {_PIECES} SELECT doc_id, CAST(pos AS INTEGER) AS pos, token FROM pieces"

DROP_SHORT_TOKENS_SQL = (
    f"WITH {_DOCS}, {_PIECES}, {_TOKENS} SELECT doc_id, CAST(pos AS INTEGER) AS pos, token FROM toks"
)

TERM_INDEX_SQL = (
    f"WITH {_DOCS}, {_PIECES}, {_TOKENS} "
    f"SELECT term, {bucket_sql('term')} AS idx FROM (SELECT DISTINCT token AS term FROM toks)"
)

HASHED_TF_SQL = (
    f"WITH {_DOCS}, {_PIECES}, {_TOKENS}, {_BUCKETS} "
    "SELECT doc_id, idx, count(*)::BIGINT AS tf FROM b GROUP BY doc_id, idx"
)

DOCUMENT_FREQUENCY_SQL = (
    f"WITH {_DOCS}, {_PIECES}, {_TOKENS}, {_BUCKETS}, {_FREQ} "
    "SELECT idx, df::BIGINT AS df, n.n::BIGINT AS n_docs FROM freq CROSS JOIN n"
)

IDF_SQL = (
    f"WITH {_DOCS}, {_PIECES}, {_TOKENS}, {_BUCKETS}, {_FREQ} "
    "SELECT idx, df::BIGINT AS df, ln((n.n + 1)::DOUBLE / (df + 1)) AS idf FROM freq CROSS JOIN n"
)

TFIDF_SQL = (
    f"WITH {_DOCS}, {_PIECES}, {_TOKENS}, {_BUCKETS}, {_FREQ}, "
    "tf AS (SELECT doc_id, idx, count(*) AS tf FROM b GROUP BY doc_id, idx) "
    "SELECT doc_id, idx, tf * ln((n.n + 1)::DOUBLE / (df + 1)) AS weight FROM tf JOIN freq USING (idx) CROSS JOIN n"
)

WINDOW_FIRST_SQL = (
    "SELECT doc_id, CAST(row_number() OVER (ORDER BY doc_id) - 1 AS INTEGER) AS rank "
    "FROM corpus_docs ORDER BY doc_id LIMIT 500"
)

WINDOW_LATEST_SQL = (
    "SELECT doc_id, CAST(row_number() OVER (ORDER BY doc_id DESC) - 1 AS INTEGER) AS rank "
    "FROM corpus_docs ORDER BY doc_id DESC LIMIT 500"
)

RELEVANCE_MODEL_SQL = _model("SELECT doc_id FROM docs ORDER BY doc_id LIMIT 500")

RELEVANCE_LATEST_SQL = _model("SELECT doc_id FROM docs ORDER BY doc_id DESC LIMIT 500")

MODEL_STATS_SQL = (
    f"WITH m AS ({RELEVANCE_MODEL_SQL}) SELECT count(*)::BIGINT AS n_entries, "
    "count(*) FILTER (WHERE weight <> 0)::BIGINT AS n_nonzero, count(*) * 100.0 / 1048576 AS density_pct FROM m"
)

TERM_SCORES_SQL = (
    f"WITH m AS ({RELEVANCE_MODEL_SQL}), p AS (SELECT probe_id, term, {bucket_sql('term')} AS idx FROM probe_terms) "
    "SELECT probe_id, term, idx, CASE WHEN term IS NULL THEN NULL ELSE coalesce(m.weight, 0.0) END AS score "
    "FROM p LEFT JOIN m USING (idx)"
)

CORPUS_BATCH_STATS_SQL = (
    f"WITH {_DOCS}, {_PIECES}, {_TOKENS}, "
    "tc AS (SELECT doc_id, count(*) AS k FROM toks GROUP BY doc_id) "
    "SELECT batch_id, count(*)::BIGINT AS n_docs, count(*) FILTER (WHERE tc.k IS NULL)::BIGINT AS n_tokenless, "
    "sum(length(text) + 1)::BIGINT AS n_chars, min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id "
    "FROM docs LEFT JOIN tc USING (doc_id) GROUP BY batch_id"
)

DUPLICATE_DOCUMENTS_SQL = (
    "SELECT min(doc_id) AS first_doc_id, count(*)::BIGINT AS n_copies, count(DISTINCT batch_id)::BIGINT AS n_batches, "
    "length(text)::BIGINT AS n_chars FROM corpus_docs WHERE text IS NOT NULL GROUP BY text HAVING count(*) >= 2"
)

DEDUPE_FETCHES_SQL = (
    "SELECT mailbox_id, uid, arg_min(fetch_id, (fetched_at, fetch_id)) AS fetch_id, "
    "arg_min_null(internal_date, (fetched_at, fetch_id)) AS internal_date, arg_min_null(raw, (fetched_at, fetch_id)) AS raw, "
    "count(*)::BIGINT AS n_fetches, count(DISTINCT raw)::BIGINT AS n_raw_variants, "
    "min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at FROM mail_raw GROUP BY mailbox_id, uid"
)

SUM_SAVED_VECTORS_SQL = (
    "WITH v AS (SELECT * FROM saved_vectors WHERE indices IS NOT NULL AND \"values\" IS NOT NULL "
    "AND len(indices) = len(\"values\") "
    "AND len(list_filter(indices, lambda i: i IS NULL OR i < 0 OR i >= size)) = 0 "
    "AND len(list_distinct(indices)) = len(indices) AND indices = list_sort(indices) "
    "AND len(list_filter(\"values\", lambda x: x IS NULL OR isnan(x))) = 0 "
    "AND len(\"values\") = len(list_filter(\"values\", lambda x: x IS NOT NULL))), "
    "e AS (SELECT kind, size, unnest(indices) AS idx, unnest(\"values\") AS value FROM v) "
    "SELECT kind, size, idx, sum(value) AS value, count(*)::BIGINT AS n_vectors FROM e GROUP BY kind, size, idx"
)

CORPUS_DOCUMENT_STATS_SQL = (
    f"WITH {_DOCS}, {_PIECES}, {_TOKENS}, {_BUCKETS}, "
    "tc AS (SELECT doc_id, count(*) AS k, count(DISTINCT idx) AS nb FROM b GROUP BY doc_id), "
    "win AS (SELECT doc_id FROM docs ORDER BY doc_id LIMIT 500) "
    "SELECT c.doc_id, coalesce(length(c.text), 0)::BIGINT AS n_chars, coalesce(tc.k, 0)::BIGINT AS n_tokens, "
    "coalesce(tc.nb, 0)::BIGINT AS n_buckets, c.doc_id IN (SELECT doc_id FROM win) AS in_window "
    "FROM corpus_docs c LEFT JOIN tc USING (doc_id)"
)

TOP_RELEVANT_TERMS_SQL = (
    f"WITH {_DOCS}, {_PIECES}, {_TOKENS}, {_BUCKETS}, {_FREQ}, "
    "win AS (SELECT doc_id FROM docs ORDER BY doc_id LIMIT 500), "
    "wb AS (SELECT * FROM b WHERE doc_id IN (SELECT doc_id FROM win)), "
    "m AS (SELECT idx, ln((n.n + 1)::DOUBLE / (freq.df + 1)) * count(*) AS weight "
    "FROM wb JOIN freq USING (idx) CROSS JOIN n GROUP BY idx, n.n, freq.df), "
    "t AS (SELECT token AS term, any_value(idx) AS idx, count(*) AS window_count FROM wb GROUP BY token) "
    "SELECT CAST(row_number() OVER (ORDER BY weight DESC, term) AS INTEGER) AS rank, term, idx, weight AS score, "
    "window_count::BIGINT AS window_count FROM t JOIN m USING (idx) ORDER BY weight DESC, term LIMIT 100"
)

COMPARE_FIRST_LATEST_SQL = (
    f"WITH a AS ({RELEVANCE_MODEL_SQL}), l AS ({RELEVANCE_LATEST_SQL}) "
    "SELECT coalesce(a.idx, l.idx) AS idx, a.weight AS weight_first, l.weight AS weight_latest, "
    "coalesce(l.weight, 0.0) - coalesce(a.weight, 0.0) AS diff FROM a FULL OUTER JOIN l ON a.idx = l.idx"
)

TERM_BUCKET_COLLISIONS_SQL = (
    f"WITH {_DOCS}, {_PIECES}, {_TOKENS}, {_BUCKETS} "
    "SELECT idx, count(DISTINCT token)::BIGINT AS n_terms, list_sort(list(DISTINCT token)) AS terms, "
    "count(*)::BIGINT AS n_occurrences FROM b GROUP BY idx HAVING count(DISTINCT token) >= 2"
)
