WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), words AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS total FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
langs AS (SELECT lang, count(*)::HUGEINT AS v, sum(total)::HUGEINT AS n FROM kept GROUP BY lang),
uses AS (SELECT lang, source, term, count(*)::HUGEINT AS c FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (
  SELECT d.lang, d.source, coalesce(any_value(l.v), 0) AS v,
         coalesce((SELECT sum(c) FROM uses u WHERE u.lang = d.lang AND u.source = d.source), 0)::HUGEINT AS n
  FROM docs d LEFT JOIN langs l USING (lang) GROUP BY d.lang, d.source
), shares AS (
  SELECT s.lang, s.source, k.term, k.total, coalesce(u.c, 0) AS c,
         1 + (1000000000::HUGEINT * (coalesce(u.c, 0) + 5)) // (s.n + 5 * s.v) AS p
  FROM sources s JOIN kept k USING (lang) LEFT JOIN uses u ON (u.lang, u.source, u.term) = (s.lang, s.source, k.term)
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce((SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y USING (lang, term)
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  UNION ALL
  SELECT s.lang, s.source, 'term', s.term, s.p - q FROM (
    SELECT s.*, 1 + (1000000000::HUGEINT * (s.total + 5)) // (l.n + 5 * l.v) AS q FROM shares s JOIN langs l USING (lang) WHERE c > 0
  ) s WHERE p > q
)
SELECT lang, source, part, item, value::BIGINT AS value, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
