-- A correct version history breaks none of the interval checks in any dimension.
SELECT dimension, "check", CAST(violations AS BIGINT) AS violations FROM (VALUES
  ('dim_customer', 'one_current', 0),
  ('dim_customer', 'current_open', 0),
  ('dim_customer', 'ordered', 0),
  ('dim_customer', 'contiguous', 0),
  ('dim_customer', 'no_overlap', 0),
  ('dim_customer', 'unique_key', 0),
  ('dim_product', 'one_current', 0),
  ('dim_product', 'current_open', 0),
  ('dim_product', 'ordered', 0),
  ('dim_product', 'contiguous', 0),
  ('dim_product', 'no_overlap', 0),
  ('dim_product', 'unique_key', 0),
  ('dim_employee', 'one_current', 0),
  ('dim_employee', 'current_open', 0),
  ('dim_employee', 'ordered', 0),
  ('dim_employee', 'contiguous', 0),
  ('dim_employee', 'no_overlap', 0),
  ('dim_employee', 'unique_key', 0),
  ('dim_marketing_program', 'one_current', 0),
  ('dim_marketing_program', 'current_open', 0),
  ('dim_marketing_program', 'ordered', 0),
  ('dim_marketing_program', 'contiguous', 0),
  ('dim_marketing_program', 'no_overlap', 0),
  ('dim_marketing_program', 'unique_key', 0),
  ('dim_policy', 'one_current', 0),
  ('dim_policy', 'current_open', 0),
  ('dim_policy', 'ordered', 0),
  ('dim_policy', 'contiguous', 0),
  ('dim_policy', 'no_overlap', 0),
  ('dim_policy', 'unique_key', 0)
) AS t(dimension, "check", violations)
