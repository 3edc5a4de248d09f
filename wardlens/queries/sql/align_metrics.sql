-- uses: feed_months
SELECT entity_id, ref_year, ref_month,
       sent['admissions']::DOUBLE AS admissions,
       sent['stays']::DOUBLE AS stays,
       sent['bed_days']::DOUBLE AS bed_days,
       sent['published_avg_stay']::DOUBLE AS published_avg_stay,
       sent['amount'] AS amount,
       sent['deaths']::DOUBLE AS deaths,
       sent['ward_public']::DOUBLE AS ward_public,
       sent['ward_all']::DOUBLE AS ward_all,
       sent['icu_public']::DOUBLE AS icu_public,
       sent['icu_all']::DOUBLE AS icu_all,
       cardinality(sent)::INT AS metrics_sent
FROM feed_months
