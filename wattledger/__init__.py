"""Billing, settlement and generator payouts for shared energy plants, on Apache Spark."""
