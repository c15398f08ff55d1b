WITH RECURSIVE off_days AS (SELECT store, business_day, difference FROM report WHERE difference <> 0),
streaks AS (
    SELECT today.*, today.business_day AS first_day
    FROM off_days today
    ANTI JOIN off_days eve ON eve.store = today.store AND eve.business_day = today.business_day - 1
    UNION ALL
    SELECT off_days.*, first_day
    FROM streaks
    JOIN off_days ON off_days.store = streaks.store AND off_days.business_day = streaks.business_day + 1
)
SELECT store, first_day, max(business_day) AS last_day, count(*)::INTEGER AS streak_days,
       sum(difference)::DECIMAL(18, 2) AS net_difference
FROM streaks
GROUP BY store, first_day
HAVING count(*) >= 3
