"""Mapping from business column names to source column names. Unlisted columns keep their source names."""

from wattledger.operators.normalize import Entity
from wattledger.sources import entities

_PLANT_MONTH_SOURCE_NAMES = {
    "generator": "gerador",
    "plant": "usina",
    "utility": "disco",
    "accrual_month": "mes_referencia",
}

SOURCE_NAMES: dict[Entity, dict[str, str]] = {
    entities.CUSTOMER_MONTHS: {
        "installation": "numero_instalacao",
        **_PLANT_MONTH_SOURCE_NAMES,
        "opening_balance": "saldo_bop_k_wh",
        "closing_balance": "saldo_eop_k_wh",
        "churn": "churn_k_wh",
        "credits_received": "creditos_recebidos_no_mes_k_wh",
        "credits_received_earlier": "creditos_recebidos_de_meses_anteriores_k_wh",
        "credits": "creditos_faturados_k_wh",
        "credits_offset": "creditos_compensados_do_mes_k_wh",
        "credits_offset_earlier": "creditos_compensados_de_meses_anteriores_k_wh",
        "customer_discount": "desconto_cliente_percentage",
        "generator_discount": "desconto_gerador_percentage",
        "official_gross": "gmv_real_oficial_brl",
        "gross": "gmv_gerador_brl",
        "platform_fee": "take_rate_plataforma_brl",
        "tariff": "tarifa_de_saida_brl_per_k_wh",
        "federal_tax": "pis_per_cofins_nao_compensado_plataforma_brl_k_wh",
        "state_tax": "icms_nao_compensado_plataforma_brl_per_k_wh",
        "adjustment": "ajuste_custo_disp_gerador_brl",
        "unit_discount": "desconto_gerador_brl_per_k_wh",
        "exceptions": "excecoes",
    },
    entities.PLANT_MONTHS: {
        **_PLANT_MONTH_SOURCE_NAMES,
        "injected": "creditos_injetados_k_wh",
        "contracted": "geracao_prevista_no_contrato_k_wh",
        "generated": "geracao_realizada_gerador_k_wh",
        "fee_incurred": "tusd_brl",
        "fee_month": "mes_de_desconto_tusd_gerador",
        "property_rent": "aluguel_imoveis_brl",
        "equipment_rent": "aluguel_equipamento_brl",
        "maintenance_cost": "operations_and_maintenance_cost_brl",
        "grid_fee": "tusd_descontada_gerador",
    },
    entities.RATE_BANDS: {
        "schedule_id": "id_tr",
        "band_min": "desempenho_min",
        "band_max": "desempenho_max",
        "rate": "tr_percentual",
        "valid_from": "data_inicio",
        "valid_to": "data_final",
        "generator": "gerador",
        "utility": "disco",
    },
    entities.CHARGES: {
        "installation": "disco_consumer_unit_id",
        "accrual_month": "reference_month",
    },
    entities.EDGES: {},
    **{
        entities.NODE_ENTITIES[node_type]: {
            name: f"{prefix}_{name}" for name in entities.PAYMENT_AMOUNTS
        }
        for node_type, prefix in entities.AMOUNT_PREFIXES.items()
    },
}


def get_column_mapping(entity: Entity) -> dict[str, str]:
    """Return a mapping from business name to source name for every column of an entity, in schema order."""
    business_names = {source: name for name, source in SOURCE_NAMES[entity].items()}
    return {business_names.get(source, source): source for source in entity.kinds}
