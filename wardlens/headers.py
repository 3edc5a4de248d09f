"""Portuguese column headers, for compatibility with existing spreadsheets and dashboards."""

from collections.abc import Sequence

from wardlens.vocabulary import CLOSED_YEAR

# Maps each CSV output column to its established Portuguese header.
PORTUGUESE_HEADERS = {
    "entity_id": "uf_cod",
    "entity_name": "uf_nome",
    "ref_year": "ano",
    "ref_month": "mes",
    "period": "competencia",
    "admissions": "aih_aprovadas",
    "stays": "internacoes",
    "bed_days": "dias_permanencia",
    "amount": "valor_total",
    "deaths": "obitos",
    "ward_public": "leitos_int_sus",
    "ward_all": "leitos_int_exist",
    "icu_public": "leitos_comp_sus",
    "icu_all": "leitos_comp_exist",
    "population": "populacao",
    "days_in_month": "dias_no_mes",
    "median_ratio": "razao_mediana",
    "suspect": "competencia_suspeita",
    "beds_public": "leitos_sus_total",
    "beds_all": "leitos_exist_total",
    "occupancy_pct": "taxa_ocupacao_pct",
    "avg_stay": "media_permanencia",
    "avg_cost": "custo_medio_aih",
    "mortality_pct": "taxa_mortalidade_pct",
    "beds_per_1k": "leitos_sus_por_mil_hab",
    "admissions_per_1k": "aih_por_mil_hab",
    "admissions_per_bed": "pressao_aih_por_leito",
    "public_share_pct": "pct_rede_sus",
    "icu_share_pct": "pct_leitos_uti",
    "valid_months": "meses_validos",
    "days_in_period": "dias_no_periodo",
    "cluster_id": "cluster",
    "cluster_name": "cluster_nome",
    "entities": "ufs",
    "entity_abbr": "uf_sigla",
    "region": "regiao",
    "period_date": "data_competencia",
}

# When both average stay columns are present, the published one gets the unsuffixed header.
_AVG_STAY_HEADERS = {
    "published_avg_stay": "media_permanencia",
    "avg_stay": "media_permanencia_calc",
}


def to_portuguese(columns: Sequence[str], year: int = CLOSED_YEAR) -> list[str]:
    headers = PORTUGUESE_HEADERS | (
        _AVG_STAY_HEADERS if "published_avg_stay" in columns else {}
    )
    headers["closed_year"] = f"ano_fechado_{year}"
    return [headers.get(name, name) for name in columns]


def from_portuguese(headers: Sequence[str]) -> list[str]:
    """Map an annual table's Portuguese headers to column names. Unknown headers pass through."""
    column_by_header = {header: name for name, header in PORTUGUESE_HEADERS.items()}
    return [column_by_header.get(header, header) for header in headers]
