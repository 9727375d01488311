WITH seasons AS (
    SELECT competition_id, season, team_id,
           string_agg(['L', 'D', 'W'][sign(scored - conceded) + 2], '' ORDER BY week, id) AS letters
    FROM ${team_results}
    GROUP BY ALL
)
SELECT competition_id, season, team_id,
       right(letters, 5) AS form,
       (3 * len(regexp_extract_all(form, 'W')) + len(regexp_extract_all(form, 'D')))::INT AS form_points,
       list_max([length(run) FOR run IN regexp_split_to_array(letters, '[DL]')])::INT AS longest_wins,
       list_max([length(run) FOR run IN string_split(letters, 'L')])::INT AS longest_unbeaten
FROM seasons
