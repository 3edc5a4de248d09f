SELECT range AS state_code,
       ['Norte', 'Nordeste', 'Sudeste', 'Sul', 'Centro-Oeste'][range // 10] AS region
FROM range(10, 60)
