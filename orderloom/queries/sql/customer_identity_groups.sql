WITH RECURSIVE clues AS (
    SELECT DISTINCT customer_id,
           unnest([[lower(trim(email, ' '))], [lower(trim(name, ' ')), lower(trim(city, ' '))]]) AS clue
    FROM feed_customers
    WHERE customer_id IS NOT NULL
), telling AS (
    SELECT * FROM clues
    WHERE len(list_filter(clue, lambda part: part <> '')) = len(clue)
    QUALIFY count(*) OVER (PARTITION BY clue) <= 50
), links AS (
    SELECT DISTINCT a.customer_id AS source, b.customer_id AS target FROM telling a JOIN telling b USING (clue)
), reachable AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM clues
    UNION
    SELECT customer_id, target FROM reachable JOIN links ON source = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
