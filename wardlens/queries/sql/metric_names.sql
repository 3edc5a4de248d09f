SELECT unnest(['admissions', 'stays', 'bed_days', 'published_avg_stay', 'amount', 'deaths',
               'ward_public', 'ward_all', 'icu_public', 'icu_all']) AS metric
