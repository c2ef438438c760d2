-- Every dictionary entry whose surface equals a segment's text at an offset.
WITH seg AS (
  SELECT t.post_id, t.revision, CAST(r.i - 1 AS BIGINT) AS segment_index, t.segs[r.i] AS segment
  FROM (SELECT post_id, revision, regexp_extract_all(body, '[^。、]*[。、]|[^。、]+') AS segs
        FROM ja_posts WHERE body IS NOT NULL) t,
       range(1, len(t.segs) + 1) r(i)),
lens AS (SELECT DISTINCT length(surface) AS len FROM lex_words)
SELECT s.post_id, s.revision, s.segment_index, CAST(o.i AS BIGINT) AS start,
       CAST(l.len AS BIGINT) AS length, w.entry_id
FROM seg s, range(0, length(s.segment)) o(i), lens l, lex_words w
WHERE o.i + l.len <= length(s.segment) AND w.surface = substring(s.segment, o.i + 1, l.len)
