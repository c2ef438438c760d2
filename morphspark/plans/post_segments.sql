-- Sentence segments of every non-NULL post body: cut after each 。 and 、 (kept).
SELECT t.post_id, t.revision, CAST(r.i - 1 AS BIGINT) AS segment_index, t.segs[r.i] AS segment
FROM (SELECT post_id, revision, regexp_extract_all(body, '[^。、]*[。、]|[^。、]+') AS segs
      FROM ja_posts WHERE body IS NOT NULL) t,
     range(1, len(t.segs) + 1) r(i)
