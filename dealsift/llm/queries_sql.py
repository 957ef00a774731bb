"""DuckDB equivalents of ``queries``, where expressible in SQL. The caller must register a ``crc32(text)`` function."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

SHARD_ASSIGNMENTS = """
WITH RECURSIVE jumps(doc_id, state, shard) AS (
    SELECT doc_id, doc_id::UHUGEINT, 0::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, (state * 2862933555777941757 + 1) % (1::UHUGEINT << 64) AS next_state,
           floor((shard + 1) * (2147483648 / ((next_state >> 33) + 1)::DOUBLE))::BIGINT
    FROM jumps WHERE shard <= 40
), dealt AS (
    SELECT doc_id, max(shard) FILTER (shard < 40)::INT AS shard, max(shard) FILTER (shard <= 40)::INT AS grown_shard
    FROM jumps GROUP BY doc_id
)
SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size, crc32(coalesce(text, '')) AS text_crc32, 'key' AS law, shard,
       row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot, grown_shard
FROM documents JOIN dealt USING (doc_id)
"""

WORD_MODEL_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
           unnest(list_append(regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

BENCHMARK_OVERLAPS = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents), windows AS (
    SELECT item_id, size,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
    FROM (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark) WHERE size > 0
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), phrases AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
    FROM places
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + sizes.size)) AS hit
    FROM phrases p(doc_id, place, ahead), (SELECT DISTINCT size FROM windows) sizes, windows w(item_id, size, phrase)
    WHERE array_to_string(ahead[:sizes.size], ' ') = phrase AND w.size = sizes.size
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

TOP_PHRASES = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und'), unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')) FROM documents)
         AS cut(lang, piece)
), totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang), frequent AS (
    SELECT lang, words[start : start + size - 1] AS words, count(*) AS a
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM pieces, range(1, 6) sizes(size))
    GROUP BY ALL HAVING a >= 100
), cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM frequent), scored AS (
    SELECT lang, cuts.words, cuts.a, head.a AS l, rest.a AS r, n,
           (1000::HUGEINT * cuts.a * n // (head.a::HUGEINT * rest.a))::BIGINT AS score
    FROM cuts JOIN totals USING (lang) JOIN frequent head USING (lang) JOIN frequent rest USING (lang)
    WHERE head.words = cuts.words[:k] AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY lang, cuts.words ORDER BY score, k) = 1
), covered AS (
    SELECT lang, words[start:stop] AS words, a FROM frequent, range(1, 6) starts(start), range(1, 6) stops(stop)
    WHERE start < stop AND stop <= len(words) AND stop - start + 1 < len(words)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
       array_to_string(words, ' ') AS phrase, a, l, r, n, score
FROM scored ANTI JOIN covered USING (lang, words, a) QUALIFY rank <= 2000
"""

# Reads ``members(conv_id)`` and ``ordered_turns(conv_id, place, role, text)``.
TRIE_NODES = """
WITH whole AS (
    SELECT conv_id, coalesce(list([role, text] ORDER BY place) FILTER (place IS NOT NULL), []) AS turns
    FROM members LEFT JOIN ordered_turns USING (conv_id) GROUP BY conv_id
), nodes AS (
    SELECT turns[:depth] AS path, min(conv_id) AS conv_id, count(*) AS n_convs,
           sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (depth = len(turns)), '')) AS ends_sha256
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM whole) GROUP BY path
), children AS (SELECT path[:-2] AS path, count(*) AS n FROM nodes WHERE len(path) > 0 GROUP BY 1), subtrees AS (
    SELECT path[:depth] AS path, count(*) FILTER (n IS NULL) AS n_leaves,
           sum((n_convs - 1) * coalesce(strlen(path[-1][2]), 0))::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(len(path) + 1)) AS depth FROM nodes LEFT JOIN children USING (path)) GROUP BY 1
)
SELECT nodes.conv_id, len(nodes.path) AS depth, parent.conv_id AS parent_conv_id, nodes.n_convs,
       coalesce(n, 0) AS n_children, n_leaves, saved_tokens, nodes.ends_sha256
FROM nodes JOIN subtrees USING (path) LEFT JOIN children USING (path)
LEFT JOIN (SELECT path AS above, conv_id FROM nodes) parent ON len(nodes.path) > 0 AND above = nodes.path[:-2]
"""

ORDERED_TURNS = """
SELECT conv_id, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text) AS place, role, text
FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
"""

SHARED_PREFIXES = f"""
WITH members AS (SELECT DISTINCT conv_id FROM conversations), ordered_turns AS ({ORDERED_TURNS}) FROM ({TRIE_NODES})
"""
