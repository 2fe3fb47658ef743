-- Per reviewed title: review count, means and title attributes.
SELECT r.anime_id, count(*) AS review_count, avg(review_score) AS avg_score, avg(score_overall) AS avg_overall,
       avg(score_story) AS avg_story, avg(score_animation) AS avg_animation, avg(score_sound) AS avg_sound,
       avg(score_character) AS avg_character, avg(score_enjoyment) AS avg_enjoyment,
       any_value(t.title) AS title, any_value(t.popularity) AS popularity, any_value(t.ranked) AS ranked
FROM silver_reviews r LEFT JOIN silver_titles t ON r.anime_id = t.anime_id
GROUP BY r.anime_id
