-- Groups of word-list entries equal in every field but entry_id.
SELECT min(entry_id) AS first_entry_id, count(*) AS entries, surface
FROM lex_words
GROUP BY surface, left_id, right_id, cost, pos1, pos2, pos3, pos4, conj_type, conj_form,
         base_form, reading, pronunciation
HAVING count(*) >= 2
