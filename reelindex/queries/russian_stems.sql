-- The Snowball stem of each token in russian_words (token), one step of the algorithm at a time.
-- Only rv, the part after the first vowel, can lose an ending.
WITH parts AS (
    SELECT token, regexp_extract(replace(token, 'ё', 'е'), '^[^аеиоуыэюя]*.?') AS head,
           replace(token, 'ё', 'е')[len(head) + 1:] AS rv
    FROM russian_words
), step_1 AS (
    SELECT token, head, coalesce(
        nullif(regexp_replace(rv, '(?:([ая])|[иы])(?:в|вши|вшись)$', '\1'), rv),
        regexp_replace(
            nullif(regexp_replace(active, '(ее|ие|ые|ое|ими|ыми|ей|ий|ый|ой|ем|им|ым|ом|его|ого|'
                   || 'ему|ому|их|ых|ую|юю|ая|яя|ою|ею)$', ''), active),
            '(?:([ая])(?:ем|нн|вш|ющ|щ)|ивш|ывш|ующ)$', '\1'),
        nullif(regexp_replace(active, '(?:([ая])(?:ла|на|ете|йте|ли|й|л|ем|н|ло|но|ет|ют|ны|ть|'
               || 'ешь|нно)|ила|ыла|ена|ейте|уйте|ите|или|ыли|ей|уй|ил|ыл|им|ым|ен|ило|ыло|ено|'
               || 'ят|ует|уют|ит|ыт|ены|ить|ыть|ишь|ую|ю)$', '\1'), active),
        regexp_replace(active, '(а|ев|ов|ие|ье|е|иями|ями|ами|еи|ии|и|ией|ей|ой|ий|й|иям|ям|ием|'
                       || 'ем|ам|ом|о|у|ах|иях|ях|ы|ь|ию|ью|ю|ия|ья|я)$', '')) AS rv
    FROM (SELECT *, regexp_replace(rv, '(ся|сь)$', '') AS active FROM parts)
), step_2 AS (
    SELECT token, head, regexp_replace(rv, 'и$', '') AS rv FROM step_1
), step_3 AS (
    SELECT token, head,
           if(len(regexp_extract_all(head || cut, '[аеиоуыэюя][^аеиоуыэюя]')) > 1, cut, rv) AS rv
    FROM (SELECT *, regexp_replace(rv, 'ость?$', '') AS cut FROM step_2)
)
SELECT token, head || if(rv LIKE '%ь', left(rv, -1),
                         regexp_replace(regexp_replace(rv, 'ейше?$', ''), 'нн$', 'н')) AS stem
FROM step_3
