-- Loans whose latest recorded repayment is older than 30 days before 2025-01-15.
select loan_id, max(recorded_at) as most_recent
from repayments group by loan_id
having max(recorded_at) < timestamp '2025-01-15 00:00:00' - interval 30 day
