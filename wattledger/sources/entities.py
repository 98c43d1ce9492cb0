"""Definitions of the eight source tables. Column names match the source system because they define the input format."""

from wattledger.operators.normalize import (
    CENTS,
    CODE,
    DATE,
    INTEGER,
    MEASURE,
    NOTE,
    TEXT,
    TEXT_MEASURE,
    TIME,
    WHOLE_MEASURE,
    Entity,
)
from wattledger.sinks.tables import MONTHLY

_DISCOUNTED_AMOUNT_COLUMNS = (
    CENTS,
    "amount amount_without_discounts temporary_discount_amount",
)
_CANCELLATION_COLUMNS = (
    (TIME, "cancelled_at"),
    (
        TEXT,
        "cancellation_reason cancellation_type cancelled_by cancellation_description",
    ),
)

# Amount columns shared by billings, bank slips and instant payments, each with its own column prefix.
PAYMENT_AMOUNTS = (
    "expected_total",
    "expected_interest",
    "expected_fine",
    "paid_total",
    "paid_interest",
    "paid_fine",
)


def _payment_amount_columns(prefix: str):
    return CENTS, " ".join(f"{prefix}_{name}" for name in PAYMENT_AMOUNTS)


CUSTOMER_MONTHS = Entity(
    name="customer_months",
    raw_name="energy_clients",
    columns=(
        (TEXT, "numero_instalacao"),
        (DATE, "mes_referencia"),
        (TEXT, "usina gerador"),
        (CODE, "disco"),
        (
            MEASURE,
            "saldo_bop_k_wh saldo_eop_k_wh churn_k_wh creditos_recebidos_no_mes_k_wh",
        ),
        (
            WHOLE_MEASURE,
            "creditos_recebidos_de_meses_anteriores_k_wh creditos_faturados_k_wh",
        ),
        (
            MEASURE,
            "creditos_compensados_do_mes_k_wh creditos_compensados_de_meses_anteriores_k_wh",
        ),
        (MEASURE, "desconto_cliente_percentage desconto_gerador_percentage"),
        (MEASURE, "gmv_real_oficial_brl gmv_gerador_brl take_rate_plataforma_brl"),
        (
            MEASURE,
            "tarifa_de_saida_brl_per_k_wh pis_per_cofins_nao_compensado_plataforma_brl_k_wh",
        ),
        (
            WHOLE_MEASURE,
            "icms_nao_compensado_plataforma_brl_per_k_wh ajuste_custo_disp_gerador_brl",
        ),
        (MEASURE, "desconto_gerador_brl_per_k_wh"),
        (TEXT, "etapa status"),
        (NOTE, "excecoes"),
    ),
    key=("numero_instalacao", "mes_referencia"),
    bulky=True,
    partition_by="mes_referencia",
    period=MONTHLY,
    cluster_by=("gerador", "usina", "disco"),
    varied=("numero_instalacao",),
)

PLANT_MONTHS = Entity(
    name="plant_months",
    raw_name="energy_farms",
    columns=(
        (TEXT, "gerador usina"),
        (CODE, "disco"),
        (DATE, "mes_referencia"),
        (WHOLE_MEASURE, "creditos_injetados_k_wh"),
        (
            MEASURE,
            "geracao_prevista_no_contrato_k_wh geracao_realizada_gerador_k_wh tusd_brl",
        ),
        (DATE, "mes_de_desconto_tusd_gerador"),
        (MEASURE, "aluguel_imoveis_brl aluguel_equipamento_brl"),
        (TEXT_MEASURE, "operations_and_maintenance_cost_brl"),
        (MEASURE, "tusd_descontada_gerador"),
    ),
    key=("usina", "mes_referencia"),
    also_required=("gerador", "disco"),
    partition_by="mes_referencia",
    period=MONTHLY,
    cluster_by=("gerador", "usina", "disco"),
)

RATE_BANDS = Entity(
    name="rate_bands",
    raw_name="energy_generator_take_rates",
    columns=(
        (TIME, "update_time"),
        (TEXT, "spreadsheet_id id_gerador id_tr"),
        (MEASURE, "desempenho_min desempenho_max tr_percentual"),
        (TEXT, "status"),
        (DATE, "data_inicio data_final"),
        (TEXT, "gerador"),
        (CODE, "disco"),
    ),
    key=("id_tr", "desempenho_min"),
    also_required=(
        "desempenho_max",
        "tr_percentual",
        "gerador",
        "disco",
        "data_inicio",
        "data_final",
    ),
    cluster_by=("gerador", "disco", "id_tr"),
)

BILLINGS = Entity(
    name="billings",
    raw_name="finance_billings",
    columns=(
        (TEXT, "source billing_id place_id"),
        _DISCOUNTED_AMOUNT_COLUMNS,
        (TEXT, "status"),
        (TIME, "create_at"),
        (DATE, "due_date original_due_date"),
        (TIME, "billing_payment_date"),
        (TEXT, "billing_energy_farm_id"),
        (INTEGER, "billing_rescheduled_times"),
        *_CANCELLATION_COLUMNS,
        _payment_amount_columns("billing"),
        (TEXT, "billing_receiver_id billing_receiver_type"),
        (TIME, "ingestion_time"),
    ),
    key=("billing_id",),
    also_required=("source", "place_id"),
    partition_by="create_at",
    cluster_by=("status", "place_id", "billing_receiver_type"),
    varied=("source", "billing_id", "place_id"),
)

CHARGES = Entity(
    name="charges",
    raw_name="finance_charges",
    columns=(
        (TEXT, "source charge_id"),
        (TIME, "create_at"),
        (DATE, "payment_date"),
        _DISCOUNTED_AMOUNT_COLUMNS,
        (TEXT, "billing_plan_id place_id disco_consumer_unit_id"),
        (CODE, "distribution_company"),
        (DATE, "reference_month"),
        (INTEGER, "pipedrive_id"),
        (TEXT, "product charge_provider_type status subscriber_id subscriber_type"),
        *_CANCELLATION_COLUMNS,
        (TEXT, "type billing_id subscription_id"),
        (TIME, "ingestion_time"),
    ),
    key=("charge_id",),
    bulky=True,
    also_required=(
        "source",
        "billing_id",
        "place_id",
        "disco_consumer_unit_id",
        "reference_month",
    ),
    partition_by="reference_month",
    period=MONTHLY,
    cluster_by=("disco_consumer_unit_id", "status", "distribution_company"),
    varied=(
        *(
            "source",
            "charge_id",
            "billing_plan_id",
            "place_id",
            "disco_consumer_unit_id",
        ),
        *("subscriber_id", "billing_id", "subscription_id"),
    ),
)

BANK_SLIPS = Entity(
    name="bank_slips",
    raw_name="finance_boletos",
    columns=(
        (TEXT, "source"),
        (INTEGER, "bank_slip_id"),
        (TIME, "create_at"),
        (CENTS, "amount"),
        (TEXT, "place_id"),
        (DATE, "due_date"),
        (INTEGER, "our_number"),
        (TEXT, "receiver_name receiver_id receiver_type"),
        _payment_amount_columns("bank_slip"),
        (DATE, "payment_date"),
        (TEXT, "status"),
        (TIME, "ingestion_time"),
    ),
    key=("bank_slip_id",),
    also_required=("source", "place_id"),
    partition_by="due_date",
    cluster_by=("status", "place_id", "receiver_type"),
    varied=("source", "bank_slip_id", "our_number", "place_id"),
)

INSTANT_PAYMENTS = Entity(
    name="instant_payments",
    raw_name="finance_pixs",
    columns=(
        (TEXT, "source pix_id"),
        (TIME, "create_at"),
        (TEXT, "status"),
        (CENTS, "amount"),
        (DATE, "due_date"),
        (TEXT, "place_id receiver_id receiver_type"),
        _payment_amount_columns("pix"),
        (DATE, "payment_date"),
        (TEXT, "billing_id pix_code tx_id"),
        (TIME, "ingestion_time"),
    ),
    key=("pix_id",),
    also_required=("source", "billing_id", "place_id"),
    partition_by="due_date",
    cluster_by=("billing_id", "status", "place_id"),
    varied=("source", "pix_id", "place_id", "billing_id", "pix_code", "tx_id"),
)

EDGES = Entity(
    name="edges",
    raw_name="finance_relations",
    columns=((TEXT, "source target"), (TIME, "create_at ingestion_time")),
    key=("source", "target"),
    partition_by="create_at",
)

ENTITIES = (
    CUSTOMER_MONTHS,
    PLANT_MONTHS,
    RATE_BANDS,
    BILLINGS,
    CHARGES,
    BANK_SLIPS,
    INSTANT_PAYMENTS,
    EDGES,
)

# Map each graph node type prefix to its finance entity and to the prefix of its payment amount columns.
NODE_ENTITIES = {
    "billing": BILLINGS,
    "charge": CHARGES,
    "boleto": BANK_SLIPS,
    "pix": INSTANT_PAYMENTS,
}
AMOUNT_PREFIXES = {"billing": "billing", "boleto": "bank_slip", "pix": "pix"}
INSTRUMENT_TYPES = ("boleto", "pix")
