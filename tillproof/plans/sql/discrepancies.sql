SELECT store, difference, if(difference > 0, 'short', 'over') AS direction
FROM report
WHERE business_day = DATE '2023-12-28' AND difference <> 0
