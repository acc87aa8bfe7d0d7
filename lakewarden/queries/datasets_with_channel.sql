-- The totals of the eleven datasets over the rows of `in_force`. The channel breaks ties last, with
-- nulls last, so a survivor has one exactly if an otherwise equal row of its load does.
WITH built AS (
    WITH everything AS (FROM in_force), {regrouped_tables} FROM ({refresh_lake})
),
survivors AS (
    WITH everything AS (FROM in_force), {regrouped_tables}, {cleaned_tables}
    FROM valid_rows WHERE preference = 1
),
with_channel AS (
    WITH everything AS (FROM in_force WHERE channel IS NOT NULL), {regrouped_tables},
    {cleaned_tables}
    FROM valid_rows
),
counted AS (
    SELECT table_name AS dataset, count(*) AS filled
    FROM survivors SEMI JOIN with_channel USING (table_name, content, ingestion_date)
    GROUP BY ALL
)
SELECT layer, dataset, row_count, CASE WHEN layer = 'processed' THEN coalesce(filled, 0) END,
       amount_total
FROM built LEFT JOIN counted USING (dataset)
