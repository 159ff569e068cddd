-- The first two rows of each page's play table.
WITH t AS (SELECT page_id, game_code, seen_at, regexp_extract_all(html, '(?is)<table\b[^>]*>(.*?)</table>', 1)[6] AS tbl FROM play_pages), r AS (SELECT page_id, game_code, seen_at, regexp_extract_all(tbl, '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS trs FROM t WHERE tbl IS NOT NULL), x AS (SELECT page_id, game_code, seen_at, i - 1 AS row_pos, list_transform(regexp_extract_all(trs[i], '(?is)<td\b[^>]*>(.*?)</td>', 1), lambda c: trim(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&amp;', '&'))) AS cells FROM r, range(1, len(trs) + 1) AS g(i))
SELECT page_id, CAST(row_pos AS INTEGER) AS row_pos, cells[1] AS play FROM x WHERE row_pos < 2
