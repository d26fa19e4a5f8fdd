WITH pages AS (SELECT DISTINCT pull_id, page, requested_at, (CASE WHEN status_code = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body)::INT END) AS elements FROM api_pages),
kinds AS (SELECT *, CASE WHEN elements IS NULL THEN 'error' WHEN elements = 0 THEN 'empty' WHEN elements < 200 THEN 'short' ELSE 'full' END AS kind FROM pages),
present AS (SELECT DISTINCT pull_id, page FROM kinds),
gaps AS (SELECT p.pull_id, p.page + 1 AS gap FROM present p WHERE NOT EXISTS (SELECT 1 FROM present n WHERE n.pull_id = p.pull_id AND n.page = p.page + 1)
  UNION ALL SELECT pull_id, 1 FROM present GROUP BY pull_id HAVING min(page) > 1),
first_gap AS (SELECT pull_id, min(gap) AS gap FROM gaps GROUP BY pull_id),
first_bad AS (SELECT pull_id, min(page) AS bad FROM kinds WHERE kind <> 'full' GROUP BY pull_id),
ends AS (SELECT g.pull_id, least(g.gap, coalesce(b.bad, g.gap)) AS end_page FROM first_gap g LEFT JOIN first_bad b USING (pull_id)),
read AS (SELECT k.*, e.end_page FROM kinds k JOIN ends e USING (pull_id) WHERE k.page <= e.end_page),
kept AS (SELECT * FROM read WHERE page < end_page OR kind = 'short')
SELECT pull_id, page, elements FROM kept
