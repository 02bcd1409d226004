-- Rows and NULLs of every column of every raw table.
SELECT 'policyholder' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls FROM policyholder
UNION ALL
SELECT 'policyholder' AS table_name, 'nama' AS column_name, count(*) AS rows, count(*) - count(nama) AS nulls FROM policyholder
UNION ALL
SELECT 'policyholder' AS table_name, 'tanggal_lahir' AS column_name, count(*) AS rows, count(*) - count(tanggal_lahir) AS nulls FROM policyholder
UNION ALL
SELECT 'policyholder' AS table_name, 'alamat' AS column_name, count(*) AS rows, count(*) - count(alamat) AS nulls FROM policyholder
UNION ALL
SELECT 'policyholder' AS table_name, 'referral_code' AS column_name, count(*) AS rows, count(*) - count(referral_code) AS nulls FROM policyholder
UNION ALL
SELECT 'policyholder' AS table_name, 'tanggal_daftar' AS column_name, count(*) AS rows, count(*) - count(tanggal_daftar) AS nulls FROM policyholder
UNION ALL
SELECT 'policyholder_update' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls FROM policyholder_update
UNION ALL
SELECT 'policyholder_update' AS table_name, 'nama' AS column_name, count(*) AS rows, count(*) - count(nama) AS nulls FROM policyholder_update
UNION ALL
SELECT 'policyholder_update' AS table_name, 'tanggal_lahir' AS column_name, count(*) AS rows, count(*) - count(tanggal_lahir) AS nulls FROM policyholder_update
UNION ALL
SELECT 'policyholder_update' AS table_name, 'alamat' AS column_name, count(*) AS rows, count(*) - count(alamat) AS nulls FROM policyholder_update
UNION ALL
SELECT 'policyholder_update' AS table_name, 'referral_code' AS column_name, count(*) AS rows, count(*) - count(referral_code) AS nulls FROM policyholder_update
UNION ALL
SELECT 'policyholder_update' AS table_name, 'tanggal_daftar' AS column_name, count(*) AS rows, count(*) - count(tanggal_daftar) AS nulls FROM policyholder_update
UNION ALL
SELECT 'policyholder_update' AS table_name, 'extract_date' AS column_name, count(*) AS rows, count(*) - count(extract_date) AS nulls FROM policyholder_update
UNION ALL
SELECT 'policyholder_update' AS table_name, 'seq' AS column_name, count(*) AS rows, count(*) - count(seq) AS nulls FROM policyholder_update
UNION ALL
SELECT 'insurance_product' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS nulls FROM insurance_product
UNION ALL
SELECT 'insurance_product' AS table_name, 'nama_product' AS column_name, count(*) AS rows, count(*) - count(nama_product) AS nulls FROM insurance_product
UNION ALL
SELECT 'insurance_product' AS table_name, 'jenis_product' AS column_name, count(*) AS rows, count(*) - count(jenis_product) AS nulls FROM insurance_product
UNION ALL
SELECT 'insurance_product' AS table_name, 'manfaat' AS column_name, count(*) AS rows, count(*) - count(manfaat) AS nulls FROM insurance_product
UNION ALL
SELECT 'insurance_product' AS table_name, 'premi_dasar' AS column_name, count(*) AS rows, count(*) - count(premi_dasar) AS nulls FROM insurance_product
UNION ALL
SELECT 'employee' AS table_name, 'employee_id' AS column_name, count(*) AS rows, count(*) - count(employee_id) AS nulls FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'nama' AS column_name, count(*) AS rows, count(*) - count(nama) AS nulls FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'tanggal_lahir' AS column_name, count(*) AS rows, count(*) - count(tanggal_lahir) AS nulls FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'alamat' AS column_name, count(*) AS rows, count(*) - count(alamat) AS nulls FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'jabatan' AS column_name, count(*) AS rows, count(*) - count(jabatan) AS nulls FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'department' AS column_name, count(*) AS rows, count(*) - count(department) AS nulls FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'tanggal_masuk' AS column_name, count(*) AS rows, count(*) - count(tanggal_masuk) AS nulls FROM employee
UNION ALL
SELECT 'marketing_program' AS table_name, 'program_id' AS column_name, count(*) AS rows, count(*) - count(program_id) AS nulls FROM marketing_program
UNION ALL
SELECT 'marketing_program' AS table_name, 'nama_program' AS column_name, count(*) AS rows, count(*) - count(nama_program) AS nulls FROM marketing_program
UNION ALL
SELECT 'marketing_program' AS table_name, 'start_date' AS column_name, count(*) AS rows, count(*) - count(start_date) AS nulls FROM marketing_program
UNION ALL
SELECT 'marketing_program' AS table_name, 'end_date' AS column_name, count(*) AS rows, count(*) - count(end_date) AS nulls FROM marketing_program
UNION ALL
SELECT 'marketing_program' AS table_name, 'target' AS column_name, count(*) AS rows, count(*) - count(target) AS nulls FROM marketing_program
UNION ALL
SELECT 'marketing_program' AS table_name, 'description' AS column_name, count(*) AS rows, count(*) - count(description) AS nulls FROM marketing_program
UNION ALL
SELECT 'marketing_program' AS table_name, 'jenis_program' AS column_name, count(*) AS rows, count(*) - count(jenis_program) AS nulls FROM marketing_program
UNION ALL
SELECT 'marketing_program' AS table_name, 'budget' AS column_name, count(*) AS rows, count(*) - count(budget) AS nulls FROM marketing_program
UNION ALL
SELECT 'insurance_policy' AS table_name, 'policy_id' AS column_name, count(*) AS rows, count(*) - count(policy_id) AS nulls FROM insurance_policy
UNION ALL
SELECT 'insurance_policy' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls FROM insurance_policy
UNION ALL
SELECT 'insurance_policy' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS nulls FROM insurance_policy
UNION ALL
SELECT 'insurance_policy' AS table_name, 'tanggal_mulai' AS column_name, count(*) AS rows, count(*) - count(tanggal_mulai) AS nulls FROM insurance_policy
UNION ALL
SELECT 'insurance_policy' AS table_name, 'tanggal_berakhir' AS column_name, count(*) AS rows, count(*) - count(tanggal_berakhir) AS nulls FROM insurance_policy
UNION ALL
SELECT 'insurance_policy' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls FROM insurance_policy
UNION ALL
SELECT 'insurance_policy' AS table_name, 'premium' AS column_name, count(*) AS rows, count(*) - count(premium) AS nulls FROM insurance_policy
UNION ALL
SELECT 'insurance_policy' AS table_name, 'payment_frequency' AS column_name, count(*) AS rows, count(*) - count(payment_frequency) AS nulls FROM insurance_policy
UNION ALL
SELECT 'insurance_policy' AS table_name, 'payment_method' AS column_name, count(*) AS rows, count(*) - count(payment_method) AS nulls FROM insurance_policy
UNION ALL
SELECT 'insurance_policy' AS table_name, 'sum_assured' AS column_name, count(*) AS rows, count(*) - count(sum_assured) AS nulls FROM insurance_policy
UNION ALL
SELECT 'claim' AS table_name, 'claim_id' AS column_name, count(*) AS rows, count(*) - count(claim_id) AS nulls FROM claim
UNION ALL
SELECT 'claim' AS table_name, 'policy_id' AS column_name, count(*) AS rows, count(*) - count(policy_id) AS nulls FROM claim
UNION ALL
SELECT 'claim' AS table_name, 'claim_date' AS column_name, count(*) AS rows, count(*) - count(claim_date) AS nulls FROM claim
UNION ALL
SELECT 'claim' AS table_name, 'claim_type' AS column_name, count(*) AS rows, count(*) - count(claim_type) AS nulls FROM claim
UNION ALL
SELECT 'claim' AS table_name, 'claim_description' AS column_name, count(*) AS rows, count(*) - count(claim_description) AS nulls FROM claim
UNION ALL
SELECT 'claim' AS table_name, 'claim_amount' AS column_name, count(*) AS rows, count(*) - count(claim_amount) AS nulls FROM claim
UNION ALL
SELECT 'claim' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls FROM claim
UNION ALL
SELECT 'claim' AS table_name, 'decision_date' AS column_name, count(*) AS rows, count(*) - count(decision_date) AS nulls FROM claim
UNION ALL
SELECT 'claim' AS table_name, 'approved_amount' AS column_name, count(*) AS rows, count(*) - count(approved_amount) AS nulls FROM claim
UNION ALL
SELECT 'claim' AS table_name, 'rejection_reason' AS column_name, count(*) AS rows, count(*) - count(rejection_reason) AS nulls FROM claim
UNION ALL
SELECT 'sales_activity' AS table_name, 'activity_id' AS column_name, count(*) AS rows, count(*) - count(activity_id) AS nulls FROM sales_activity
UNION ALL
SELECT 'sales_activity' AS table_name, 'employee_id' AS column_name, count(*) AS rows, count(*) - count(employee_id) AS nulls FROM sales_activity
UNION ALL
SELECT 'sales_activity' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls FROM sales_activity
UNION ALL
SELECT 'sales_activity' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS nulls FROM sales_activity
UNION ALL
SELECT 'sales_activity' AS table_name, 'program_id' AS column_name, count(*) AS rows, count(*) - count(program_id) AS nulls FROM sales_activity
UNION ALL
SELECT 'sales_activity' AS table_name, 'activity_date' AS column_name, count(*) AS rows, count(*) - count(activity_date) AS nulls FROM sales_activity
UNION ALL
SELECT 'sales_activity' AS table_name, 'activity_type' AS column_name, count(*) AS rows, count(*) - count(activity_type) AS nulls FROM sales_activity
UNION ALL
SELECT 'sales_activity' AS table_name, 'activity_channel' AS column_name, count(*) AS rows, count(*) - count(activity_channel) AS nulls FROM sales_activity
UNION ALL
SELECT 'sales_activity' AS table_name, 'duration_minutes' AS column_name, count(*) AS rows, count(*) - count(duration_minutes) AS nulls FROM sales_activity
UNION ALL
SELECT 'sales_activity' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls FROM sales_activity
UNION ALL
SELECT 'sales_activity' AS table_name, 'notes' AS column_name, count(*) AS rows, count(*) - count(notes) AS nulls FROM sales_activity
UNION ALL
SELECT 'sales_activity' AS table_name, 'resulted_in_sale' AS column_name, count(*) AS rows, count(*) - count(resulted_in_sale) AS nulls FROM sales_activity
UNION ALL
SELECT 'sales_activity' AS table_name, 'follow_up_date' AS column_name, count(*) AS rows, count(*) - count(follow_up_date) AS nulls FROM sales_activity
UNION ALL
SELECT 'investment' AS table_name, 'investment_id' AS column_name, count(*) AS rows, count(*) - count(investment_id) AS nulls FROM investment
UNION ALL
SELECT 'investment' AS table_name, 'policy_id' AS column_name, count(*) AS rows, count(*) - count(policy_id) AS nulls FROM investment
UNION ALL
SELECT 'investment' AS table_name, 'investment_type' AS column_name, count(*) AS rows, count(*) - count(investment_type) AS nulls FROM investment
UNION ALL
SELECT 'investment' AS table_name, 'risk_level' AS column_name, count(*) AS rows, count(*) - count(risk_level) AS nulls FROM investment
UNION ALL
SELECT 'investment' AS table_name, 'investment_date' AS column_name, count(*) AS rows, count(*) - count(investment_date) AS nulls FROM investment
UNION ALL
SELECT 'investment' AS table_name, 'amount' AS column_name, count(*) AS rows, count(*) - count(amount) AS nulls FROM investment
UNION ALL
SELECT 'investment' AS table_name, 'fund_manager' AS column_name, count(*) AS rows, count(*) - count(fund_manager) AS nulls FROM investment
UNION ALL
SELECT 'investment' AS table_name, 'initial_nav' AS column_name, count(*) AS rows, count(*) - count(initial_nav) AS nulls FROM investment
UNION ALL
SELECT 'investment' AS table_name, 'units_purchased' AS column_name, count(*) AS rows, count(*) - count(units_purchased) AS nulls FROM investment
UNION ALL
SELECT 'investment_return' AS table_name, 'return_id' AS column_name, count(*) AS rows, count(*) - count(return_id) AS nulls FROM investment_return
UNION ALL
SELECT 'investment_return' AS table_name, 'investment_id' AS column_name, count(*) AS rows, count(*) - count(investment_id) AS nulls FROM investment_return
UNION ALL
SELECT 'investment_return' AS table_name, 'return_date' AS column_name, count(*) AS rows, count(*) - count(return_date) AS nulls FROM investment_return
UNION ALL
SELECT 'investment_return' AS table_name, 'previous_nav' AS column_name, count(*) AS rows, count(*) - count(previous_nav) AS nulls FROM investment_return
UNION ALL
SELECT 'investment_return' AS table_name, 'current_nav' AS column_name, count(*) AS rows, count(*) - count(current_nav) AS nulls FROM investment_return
UNION ALL
SELECT 'investment_return' AS table_name, 'return_percentage' AS column_name, count(*) AS rows, count(*) - count(return_percentage) AS nulls FROM investment_return
UNION ALL
SELECT 'investment_return' AS table_name, 'return_amount' AS column_name, count(*) AS rows, count(*) - count(return_amount) AS nulls FROM investment_return
UNION ALL
SELECT 'investment_return' AS table_name, 'ytd_return' AS column_name, count(*) AS rows, count(*) - count(ytd_return) AS nulls FROM investment_return
UNION ALL
SELECT 'service_interaction' AS table_name, 'service_id' AS column_name, count(*) AS rows, count(*) - count(service_id) AS nulls FROM service_interaction
UNION ALL
SELECT 'service_interaction' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls FROM service_interaction
UNION ALL
SELECT 'service_interaction' AS table_name, 'employee_id' AS column_name, count(*) AS rows, count(*) - count(employee_id) AS nulls FROM service_interaction
UNION ALL
SELECT 'service_interaction' AS table_name, 'policy_id' AS column_name, count(*) AS rows, count(*) - count(policy_id) AS nulls FROM service_interaction
UNION ALL
SELECT 'service_interaction' AS table_name, 'interaction_date' AS column_name, count(*) AS rows, count(*) - count(interaction_date) AS nulls FROM service_interaction
UNION ALL
SELECT 'service_interaction' AS table_name, 'interaction_type' AS column_name, count(*) AS rows, count(*) - count(interaction_type) AS nulls FROM service_interaction
UNION ALL
SELECT 'service_interaction' AS table_name, 'channel' AS column_name, count(*) AS rows, count(*) - count(channel) AS nulls FROM service_interaction
UNION ALL
SELECT 'service_interaction' AS table_name, 'complaint_category' AS column_name, count(*) AS rows, count(*) - count(complaint_category) AS nulls FROM service_interaction
UNION ALL
SELECT 'service_interaction' AS table_name, 'description' AS column_name, count(*) AS rows, count(*) - count(description) AS nulls FROM service_interaction
UNION ALL
SELECT 'service_interaction' AS table_name, 'duration_minutes' AS column_name, count(*) AS rows, count(*) - count(duration_minutes) AS nulls FROM service_interaction
UNION ALL
SELECT 'service_interaction' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls FROM service_interaction
UNION ALL
SELECT 'service_interaction' AS table_name, 'resolution_time' AS column_name, count(*) AS rows, count(*) - count(resolution_time) AS nulls FROM service_interaction
UNION ALL
SELECT 'service_interaction' AS table_name, 'satisfaction_rating' AS column_name, count(*) AS rows, count(*) - count(satisfaction_rating) AS nulls FROM service_interaction
UNION ALL
SELECT 'service_interaction' AS table_name, 'follow_up_required' AS column_name, count(*) AS rows, count(*) - count(follow_up_required) AS nulls FROM service_interaction
