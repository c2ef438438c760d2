-- Occurrences of each code point over all non-NULL bodies, with its character class.
WITH cps AS (
  SELECT unicode(ch) AS code_point
  FROM (SELECT unnest(regexp_extract_all(body, '(?s).')) AS ch FROM ja_posts WHERE body IS NOT NULL)),
classes AS (SELECT DISTINCT char_class, first_code_point, last_code_point FROM lex_char_classes
            WHERE first_code_point IS NOT NULL),
counts AS (SELECT code_point, count(*) AS occurrences FROM cps GROUP BY code_point)
SELECT CAST(c.code_point AS INTEGER) AS code_point, coalesce(k.char_class, 'DEFAULT') AS char_class,
       c.occurrences
FROM counts c LEFT JOIN classes k
  ON c.code_point BETWEEN k.first_code_point AND k.last_code_point
