WITH members AS (${parsed}),
filled AS (${filled_from_context}),
training AS (SELECT * FROM filled WHERE dataset = 'train')
SELECT * REPLACE (
    ${training_fills},
    trunc(coalesce(cabin_num, (SELECT median(cabin_num) FROM training)))::BIGINT AS cabin_num,
    coalesce(cabin_deck, (SELECT cabin_deck AS v ${training_mode})) AS cabin_deck,
    coalesce(cabin_side, (SELECT cabin_side AS v ${training_mode})) AS cabin_side
)
FROM filled
