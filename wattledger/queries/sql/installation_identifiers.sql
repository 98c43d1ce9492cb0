-- The backend identifiers that each installation has used.
SELECT DISTINCT disco_consumer_unit_id AS installation, identifier, identifier_value
FROM load_charges
    UNPIVOT (identifier_value FOR identifier IN (place_id, subscriber_id, subscription_id, billing_plan_id))
