"""Data dictionary for all published columns. The descriptions are stored with the tables as column comments."""

from dataclasses import replace

from pyspark.sql.types import StructField, StructType

from wattledger.plans.closes import CLOSE_TO_REPORT_COLUMNS
from wattledger.plans.vocabulary import SOURCE_NAMES
from wattledger.sinks.tables import TableSpec

# Energy is in kWh, money in currency units, and rates and ratios are fractions.
COLUMN_DESCRIPTIONS = {
    # Identifiers and timestamps
    "generator": "Owner of the plant, to whom the payout goes",
    "generator_id": "Number of the generator",
    "plant": "Plant that produces the energy",
    "plant_id": "Number at the end of the plant's name",
    "utility": "Upper-case code of the grid operator",
    "distribution_company": "Upper-case code of the grid operator",
    "installation": "Metered unit of a customer",
    "accrual_month": "Month in which the energy was produced and credited",
    "ingestion_time": "When the source system recorded this version",
    "_ingested_at": "Time of the load that brought this version",
    "ingested_at": "Newest load time among the rows behind this one",
    # Customer energy and prices
    "opening_balance": "Energy credits at the start of the month",
    "closing_balance": "Energy credits at the end of the month",
    "churn": "Credits left behind by a customer who leaves",
    "credits_received": "Credits allocated for this month",
    "credits_received_earlier": "Credits allocated for earlier months",
    "credits": "Credits billed",
    "credits_offset": "Credits of this month set against consumption",
    "credits_offset_earlier": "Credits of earlier months set against consumption",
    "customer_discount": "Share of the tariff that the customer saves",
    "generator_discount": "Share of the tariff that the generator gives up",
    "unit_discount": "Generator's discount per kWh",
    "tariff": "Grid tariff per kWh",
    "federal_tax": "Federal tax per kWh that credits do not offset",
    "state_tax": "State tax per kWh that credits do not offset",
    "adjustment": "Availability cost added to the generator's gross value",
    "official_gross": "Value of the billed credits at the customer's price",
    "gross": "Value of the billed credits at the generator's price",
    "platform_fee": "Official minus generator's gross value, as the source states it",
    "etapa": "Processing stage in the source system",
    "exceptions": "Free-text notes on special treatment",
    # Plants and fee schedules
    "injected": "Energy that the utility recorded as fed into the grid",
    "contracted": "Energy that the contract expects",
    "generated": "Energy that the generator reports",
    "eligible": "The smaller of injected and contracted energy",
    "fee_incurred": "Grid fee incurred in the month",
    "grid_fee": "Grid fee that is deducted from the payout",
    "fee_month": "Month whose payout bears the grid fee",
    "property_rent": "Rent of the site",
    "equipment_rent": "Rent of the equipment",
    "maintenance_cost": "Cost of operation and maintenance",
    "schedule_id": "Fee schedule",
    "band_min": "Lowest performance of the band, included",
    "band_max": "Highest performance of the band, excluded",
    "rate": "Share of revenue that the platform keeps",
    "valid_from": "First day of validity",
    "valid_to": "Last day of validity",
    "update_time": "When the band was last edited",
    "spreadsheet_id": "Spreadsheet that the band comes from",
    # Finance records
    "source": "Graph node of the record, or the start of an edge",
    "source_type": "Lower-case type of the start node",
    "source_id": "Id of the start node",
    "target": "Graph node at the end of an edge",
    "target_type": "Lower-case type of the end node",
    "target_id": "Id of the end node",
    "status": "State in the source system, in its own spelling",
    "create_at": "When the record was created",
    "place_id": "Customer's premises",
    "billing_id": "Receivable",
    "billing_plan_id": "Plan under which the customer is billed",
    "billing_energy_farm_id": "Plant id in the finance system",
    "billing_rescheduled_times": "How often the due date was moved",
    "billing_payment_date": "When the billing was paid",
    "billing_receiver_id": "Account that receives the money",
    "billing_receiver_type": "Kind of the receiving account",
    "charge_id": "Charge of one installation and month",
    "charge_provider_type": "Kind of provider behind the charge",
    "type": "Kind of charge",
    "product": "Product charged",
    "subscriber_id": "Contracting customer",
    "subscriber_type": "Kind of contracting customer",
    "subscription_id": "Customer's subscription",
    "pipedrive_id": "Id in the sales system",
    "cancelled_at": "When the record was cancelled",
    "cancelled_by": "Who cancelled it",
    "cancellation_reason": "Why it was cancelled",
    "cancellation_type": "Kind of cancellation",
    "cancellation_description": "Free text on the cancellation",
    "instrument_type": "boleto for a bank slip, pix for an instant transfer",
    "instrument_id": "Id of the slip or transfer",
    "bank_slip_id": "Bank slip",
    "our_number": "Bank's number for the slip",
    "pix_id": "Instant transfer request",
    "pix_code": "Payload that the payer scans",
    "tx_id": "Transaction id of the transfer",
    "receiver_id": "Account that receives the money",
    "receiver_name": "Name of the receiving account",
    "receiver_type": "Kind of the receiving account",
    "due_date": "Current due date",
    "original_due_date": "Due date before any rescheduling",
    "payment_date": "Day of payment",
    "amount": "Nominal amount",
    "amount_without_discounts": "Amount before the temporary discount",
    "temporary_discount_amount": "Temporary discount",
    "expected_total": "Amount due at payment, with interest and fine",
    "expected_interest": "Interest due at payment",
    "expected_fine": "Fine due at payment",
    "paid_total": "Amount paid, with interest and fine",
    "paid_interest": "Interest paid",
    "paid_fine": "Fine paid",
    # Settlement
    "charge_status": "Status of the charge",
    "billing_status": "Status of the billing",
    "charge_created_at": "When the charge was created",
    "billing_created_at": "When the billing was created",
    "charge_amount": "Amount charged",
    "billing_amount": "Amount billed",
    "due_on": "Due date, or else the original one",
    "deadline": "Last day of the grace window",
    "paid_on": "UTC day of the billing's payment",
    "cash_month": "Month of the payment",
    "days_to_pay": "Days from due date to payment; negative if early",
    "bucket": "Aging bucket of the payment",
    "settlement_class": "Whether cash came within the grace window, after it, or without a due date",
    "issued": "The billing has a creation time",
    "paid": "The billing is marked paid or has a payment time",
    "on_time": "Paid by the deadline",
    "late": "Paid after the deadline",
    "not_paid_on_time": "Unpaid, undated or paid after the deadline",
    "multi_paid": "Several instruments of the billing are paid",
    "interest": "Interest paid",
    "fine": "Fine paid",
    "principal": "Amount paid without interest and fine",
    "settled": "Gross value times the share of the billing that was paid",
    "settled_on_time": "Settled value paid by the deadline",
    "settled_late": "Settled value recovered after the deadline",
    "credits_paid": "Billed credits whose billing is paid",
    "credits_on_time": "Billed credits whose billing was paid by the deadline",
    "instruments": "Number of the billing's slips and transfers",
    "slips": "Number of the billing's slips",
    "pixs": "Number of the billing's transfers",
    "paid_instruments": "Number of the billing's paid instruments",
    # Plant totals and payouts
    "installations": "Number of installations",
    "billings": "Number of distinct billings",
    "issued_count": "Customer months with an issued billing",
    "paid_count": "Customer months that are paid",
    "on_time_count": "Customer months paid by the deadline",
    "late_count": "Customer months paid after the deadline",
    "multi_paid_count": "Customer months paid through several instruments",
    "has_customers": "The plant month has customer rows",
    "has_billings": "The plant month has an issued billing",
    "gross_issued": "Gross value of the customer months with an issued billing",
    "interest_on_time": "Interest paid by the deadline",
    "fine_on_time": "Fines paid by the deadline",
    "penalties": "Interest and fines paid by the deadline",
    "injected_vs_contracted": "Injected over contracted energy",
    "injected_vs_generated": "Injected over generated energy",
    "received_vs_injected": "Allocated credits over injected energy",
    "billed_vs_received": "Billed over allocated credits",
    "fill_ratio": "Billed credits over eligible energy",
    "performance": "Credits paid on time over eligible energy; chooses the fee band",
    "out_of_range": "A figure of the row is too large for an amount, so the row is set aside",
    "bands": "Number of fee bands that apply",
    "close_date": "Last deadline of the month; null while an issued billing has none",
    "closed": "The run date has reached the close date",
    "close_status": "State of the close",
    "grace_days": "Length of the grace window",
    "revenue": "Settled value that is shared out",
    "unsettled": "Gross value not settled by the deadline",
    "payout_before_fee": "Generator's part of the revenue",
    "generator_payout": "Generator's part of the revenue minus the grid fee",
    "platform_share": "Platform's part of the revenue",
    "generator_penalties": "Generator's part of the penalties",
    "platform_penalties": "Platform's part of the penalties",
    "processed_at": "Time of the run that published the close",
}

_BUSINESS_NAMES = {
    source: name for names in SOURCE_NAMES.values() for name, source in names.items()
} | CLOSE_TO_REPORT_COLUMNS


def with_column_comments(spec: TableSpec) -> TableSpec:
    """Return a copy of the table spec with a comment on every column. Raises ``KeyError`` if a description is missing."""
    fields = [
        StructField(
            name,
            field.dataType,
            metadata={"comment": COLUMN_DESCRIPTIONS[_BUSINESS_NAMES.get(name, name)]},
        )
        for name, field in zip(spec.schema.names, spec.schema, strict=True)
    ]
    return replace(spec, schema=StructType(fields))
