-- The distinct pieces of each user's repaired list of award years.
SELECT DISTINCT user_id, elite_piece,
    CASE WHEN regexp_full_match(elite_piece, '[0-9]{4}') THEN elite_piece::INT END AS elite_year
FROM site_users, unnest(string_split(replace(elite, '20,20', '2020'), ',')) AS piece(elite_piece)
WHERE user_id IS NOT NULL AND elite_piece <> ''
