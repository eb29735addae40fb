"""DuckDB SQL equivalents of the ``queries`` reports, limited to the reports and columns SQL can reproduce exactly."""

EXACT_COPIES_SQL = r"""WITH
contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER by_precedence AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER by_precedence = 1 AS kept, sha256(content) AS text_sha256
FROM contents WINDOW by_precedence AS (PARTITION BY content ORDER BY n_chars DESC, doc_id)"""

# The columns of ``quality_verdicts`` that do not depend on the adaptive thresholds.
BASE_QUALITY_COUNTS_SQL = r"""WITH
parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM parts),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS w
    FROM placed),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, w) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)"""

# The columns of ``url_verdicts`` that do not depend on the model.
URL_RULE_MATCHES_SQL = r"""WITH
rules(rule_host, rule_path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path) GROUP BY ALL"""
