-- Words of review texts, their scores and how strongly they mark one-star reviews.
WITH reviews AS (
    SELECT DISTINCT review_id, order_id, review_score AS score, review_comment_title AS title,
           review_comment_message AS message
    FROM order_reviews
    WHERE review_score IS NOT NULL
      AND (review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL)
), words AS (
    SELECT score, UNNEST(LIST_DISTINCT(LIST_TRANSFORM(
        REGEXP_EXTRACT_ALL(CONCAT(COALESCE(title, ''), ' ', COALESCE(message, '')), '\p{L}[\p{L}\p{M}]*'),
        lambda w: LOWER(w)))) AS word
    FROM reviews
)
SELECT word, COUNT(*) AS total_reviews, AVG(score) AS avg_score,
       COUNT(*) FILTER (score = 1) AS one_star, COUNT(*) FILTER (score = 5) AS five_star,
       (COUNT(*) FILTER (score = 1) / COUNT(*))
           / NULLIF((SELECT COUNT(*) FILTER (score = 1) / COUNT(*) FROM reviews), 0) AS one_star_lift
FROM words GROUP BY word
