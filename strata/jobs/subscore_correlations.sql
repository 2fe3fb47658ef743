-- Per genre: correlation of the overall sub-score with each other sub-score over review pairs.
, pairs AS (SELECT g.genre, r.* FROM genre_bridge g JOIN silver_reviews r ON g.anime_id = r.anime_id)
SELECT genre, count(*) AS reviews,
  CASE WHEN var_pop(score_overall) FILTER (WHERE score_story IS NOT NULL) > 0 AND var_pop(score_story) FILTER (WHERE score_overall IS NOT NULL) > 0
       THEN corr(score_overall, score_story) END AS corr_story,
  CASE WHEN var_pop(score_overall) FILTER (WHERE score_animation IS NOT NULL) > 0 AND var_pop(score_animation) FILTER (WHERE score_overall IS NOT NULL) > 0
       THEN corr(score_overall, score_animation) END AS corr_animation,
  CASE WHEN var_pop(score_overall) FILTER (WHERE score_sound IS NOT NULL) > 0 AND var_pop(score_sound) FILTER (WHERE score_overall IS NOT NULL) > 0
       THEN corr(score_overall, score_sound) END AS corr_sound,
  CASE WHEN var_pop(score_overall) FILTER (WHERE score_character IS NOT NULL) > 0 AND var_pop(score_character) FILTER (WHERE score_overall IS NOT NULL) > 0
       THEN corr(score_overall, score_character) END AS corr_character,
  CASE WHEN var_pop(score_overall) FILTER (WHERE score_enjoyment IS NOT NULL) > 0 AND var_pop(score_enjoyment) FILTER (WHERE score_overall IS NOT NULL) > 0
       THEN corr(score_overall, score_enjoyment) END AS corr_enjoyment
FROM pairs GROUP BY genre
