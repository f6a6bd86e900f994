WITH RECURSIVE spellings AS (
    SELECT place, count(*) AS uses, replace(lower(place), ' ', '') AS plain
    FROM warehouse_shipments UNPIVOT (place FOR role IN (origin, destination))
    GROUP BY place
),
-- Two texts are one edit apart if they agree before and after a stretch of at most one character.
cuts AS (
    SELECT place, left(plain, kept) AS head, substr(plain, kept + skipped + 1) AS tail
    FROM spellings, range(length(plain) + 1) AS a(kept), range(2) AS b(skipped)
    WHERE length(plain) >= 8
),
links AS (
    SELECT a.place, b.place AS other FROM spellings AS a JOIN spellings AS b USING (plain)
    UNION
    SELECT a.place, b.place FROM cuts AS a JOIN cuts AS b USING (head, tail)
),
reachable AS (
    FROM links
    UNION
    SELECT reachable.place, links.other FROM reachable JOIN links ON links.place = reachable.other
)
SELECT own.place, own.uses,
    first(member.place ORDER BY member.uses DESC, member.place) AS canonical_place,
    count(*) AS cluster_size, sum(member.uses)::BIGINT AS cluster_uses
FROM spellings AS own
JOIN reachable USING (place)
JOIN spellings AS member ON member.place = reachable.other
GROUP BY ALL
