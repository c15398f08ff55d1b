WITH RECURSIVE named AS (FROM listings WHERE store <> '0x2a'),
links AS (
    SELECT DISTINCT one.store AS member, other.store AS neighbour
    FROM named one JOIN named other USING (feed, terminal)
),
reached(store, member) AS (
    SELECT store, store FROM named
    UNION
    SELECT store, neighbour FROM reached JOIN links USING (member)
)
SELECT store, min(member) AS group_name, count(*) AS group_size FROM reached GROUP BY store
