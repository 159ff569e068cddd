-- Per game: distinct non-empty plays, touchdowns, penalties and snapshots.
WITH t AS (SELECT page_id, game_code, seen_at, regexp_extract_all(html, '(?is)<table\b[^>]*>(.*?)</table>', 1)[6] AS tbl FROM play_pages), r AS (SELECT page_id, game_code, seen_at, regexp_extract_all(tbl, '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS trs FROM t WHERE tbl IS NOT NULL), x AS (SELECT page_id, game_code, seen_at, i - 1 AS row_pos, list_transform(regexp_extract_all(trs[i], '(?is)<td\b[^>]*>(.*?)</td>', 1), lambda c: trim(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&amp;', '&'))) AS cells FROM r, range(1, len(trs) + 1) AS g(i)),
p AS (SELECT DISTINCT game_code, cells[1] AS play FROM x WHERE cells[1] IS NOT NULL AND cells[1] <> ''),
c AS (SELECT game_code, count(*) AS plays,
             count(*) FILTER (WHERE contains(play, 'TOUCHDOWN')) AS touchdowns,
             count(*) FILTER (WHERE contains(play, 'Penalty') AND NOT contains(play, 'TOUCHDOWN')) AS penalties
      FROM p GROUP BY game_code),
s AS (SELECT game_code, count(DISTINCT page_id) AS snapshots FROM play_pages GROUP BY game_code)
SELECT game_code, plays, touchdowns, penalties, snapshots FROM c JOIN s USING (game_code)
