"""Reference DuckDB SQL defining the expected output of the jobs in :mod:`hornwork.llm.queries`."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS_SQL = (
    r"regexp_extract_all(coalesce({}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WORDS_SQL.format(_ASCII_LOWER_SQL.format("text"))} AS words FROM documents),
shingled AS MATERIALIZED (
    SELECT doc_id, if(len(words) = 0, [], list_distinct([
        array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ])) AS shingles
    FROM worded),
member AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM shingled),
link AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM member a JOIN member b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN link ON reached = one)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id,
       min(reached) = doc_id AS kept
FROM shingled JOIN reach USING (doc_id) GROUP BY doc_id"""

PASSAGE_REMOVALS_SQL = f"""
WITH worded AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
word AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded),
opening AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM word),
judged AS (
    SELECT *, place + 19 <= n
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM opening),
marked AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def build_page_verdicts_sql(blocked_urls_sql: str) -> str:
    """Build SQL for each page's allow/block verdict from a query selecting blocked ``url``s."""
    return rf"""
WITH rules(verdict, domain, prefix) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
located AS (
    SELECT page_id, is_page, regexp_extract(address, '://[^/?#]*([^?#]*)', 1) AS path,
           {_ASCII_LOWER_SQL.format("regexp_extract(address, '://([^/?#]*)', 1)")} AS host,
           string_split(regexp_extract(address, '://[^?#]*\??([^#]*)', 1), '&') AS parameters
    FROM (SELECT page_id, true AS is_page, coalesce(url, '') AS address FROM pages
          UNION ALL SELECT NULL, false, url FROM ({blocked_urls_sql}))),
spelled AS (
    SELECT *, concat_ws('?',
        regexp_replace(host, '(?s)^(.*@)?(www\.)?(.*?)\.*(:80|:443)?$', '\3') || rtrim(path, '/'),
        nullif(array_to_string(list_sort([
            p FOR p IN parameters
            IF NOT regexp_matches(p, '(?i)^$|^(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|$)')
        ]), '&'), '')) AS canonical
    FROM located),
marked AS (
    SELECT *, canonical <> '' AND bool_or(NOT is_page) OVER (PARTITION BY canonical) AS listed
    FROM spelled)
SELECT page_id, host, path, domain || prefix AS rule,
       coalesce(verdict, if(listed, 'block', 'allow')) AS verdict, listed
FROM marked LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
WHERE is_page QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def build_conversation_digests_sql(turns_sql: str) -> str:
    """Build SQL for per-conversation digests from a ``(conv_id, turn, role, text)`` query."""
    return f"""
WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS role, coalesce(text, '') AS text,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn, given.role, given.text) AS place
    FROM ({turns_sql}) AS given),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS all_turns,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY place) AS loss
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(all_turns) AS turns_sha256,
       length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
       length(replace(replace(all_turns, '&', '&amp;'), '<|', '&lt;|'))
           + n_turns * length('<|im_start|><|im_end|>') AS formatted_chars
FROM joined"""


URL_VERDICTS_SQL = build_page_verdicts_sql("SELECT url FROM pages WHERE false")
CONVERSATION_DIGESTS_SQL = build_conversation_digests_sql("SELECT * FROM conversations")

CONTAMINATION_SQL = f"""
WITH
doc AS MATERIALIZED (
    SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL.format(_ASCII_LOWER_SQL.format("text"))} AS words FROM documents),
item AS MATERIALIZED (
    SELECT item_id, {_ALPHANUMERIC_WORDS_SQL.format(_ASCII_LOWER_SQL.format("text"))} AS words,
           least(len(words), 10) AS width
    FROM benchmark WHERE width > 0),
wanted AS (
    SELECT item_id, unnest([
        array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM item),
offered AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest([
        array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM doc, (SELECT DISTINCT width FROM item)),
hit AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS covered
    FROM offered JOIN wanted USING (passage))
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT covered) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM doc) LEFT JOIN hit USING (doc_id)
GROUP BY doc_id"""

TOP_INNER_PRODUCTS_SQL = """
WITH scaled AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM scaled q JOIN scaled c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER
       AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""

# DuckDB has no CRC-32 function, so the `remainder` CTE builds the lookup table from the polynomial.
BENCHMARK_SIMILARITY_SQL = f"""
WITH
remainder AS (
    SELECT list(list_reduce(
        range(8), lambda crc, step: xor(crc >> 1, (crc & 1) * {0xEDB88320}), byte) ORDER BY byte
    ) AS of_byte
    FROM range(256) AS bytes(byte)),
feature AS MATERIALIZED (
    SELECT doc_id, in_target, unnest({_ALPHANUMERIC_WORDS_SQL.format(_ASCII_LOWER_SQL.format("text"))}) AS word
    FROM (SELECT doc_id, text, false AS in_target FROM documents
          UNION ALL SELECT NULL, text, true FROM benchmark)),
hashed AS MATERIALIZED (
    SELECT word, xor(list_reduce(
        [('0x' || digits)::BIGINT FOR digits IN regexp_extract_all(hex(word), '..')],
        lambda crc, byte: xor(of_byte[(xor(crc, byte) & 255) + 1], crc >> 8), {0xFFFFFFFF}
    ), {0xFFFFFFFF}) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM feature), remainder),
counted AS (
    SELECT bucket, count(*) FILTER (in_target) AS t, count(*) FILTER (NOT in_target) AS s
    FROM feature JOIN hashed USING (word) GROUP BY bucket),
gained AS (
    SELECT bucket, floor(1000 * ln(
        ((t + 1) * (sum(s) OVER () + 10000))::DOUBLE / ((s + 1) * (sum(t) OVER () + 10000))::DOUBLE
    )) AS gain
    FROM counted),
scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(avg(gain)), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5)::DOUBLE / 4294967296
           )))::BIGINT AS score
    FROM documents
    LEFT JOIN (feature JOIN hashed USING (word) JOIN gained USING (bucket)) USING (doc_id)
    GROUP BY doc_id),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored WHERE n_features >= 20 QUALIFY rank <= count(*) OVER () // 10)
SELECT * FROM scored LEFT JOIN drawn USING (doc_id)"""

_STRIPPED_LINE_SQL = (
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

LINE_REMOVALS_SQL = f"""
WITH
cut AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM cut),
keyed AS (SELECT *, {_ASCII_LOWER_SQL.format(_STRIPPED_LINE_SQL)} AS key FROM placed),
judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS goes FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id"""


def _build_kmeans_iteration_sql(iteration: int) -> str:
    """Build the CTEs for one k-means iteration: cluster assignment, then centroid update."""
    return f"""
nearest{iteration} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM component JOIN centre{iteration} USING (axis) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1),
centre{iteration + 1} AS MATERIALIZED (
    SELECT cluster, axis, coalesce(floor(sum(x) / count(x)), any_value(c))::BIGINT AS c
    FROM centre{iteration}
    LEFT JOIN (nearest{iteration} JOIN component USING (vec_id)) USING (cluster, axis)
    GROUP BY cluster, axis)"""


EMBEDDING_CLUSTERS_SQL = f"""
WITH
kept AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
component AS MATERIALIZED (
    SELECT vec_id, unnest(vector) AS x, generate_subscripts(vector, 1) AS axis FROM kept),
drawn AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster
    FROM kept QUALIFY cluster < 16),
centre0 AS MATERIALIZED (SELECT cluster, axis, x AS c FROM drawn JOIN component USING (vec_id)),
{",".join(_build_kmeans_iteration_sql(iteration) for iteration in range(4))},
named AS (
    SELECT cluster, sha256(string_agg(c::VARCHAR, ',' ORDER BY axis)) AS centroid_sha256
    FROM centre3 GROUP BY cluster)
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM nearest3 JOIN named USING (cluster)"""
