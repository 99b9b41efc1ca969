-- Rows per loan in each standard channel.
select loan_id,
    cast(sum(case when channel = 'direct_debit' then 1 else 0 end) as bigint) as direct_debit,
    cast(sum(case when channel = 'card' then 1 else 0 end) as bigint) as card,
    cast(sum(case when channel = 'bank_transfer' then 1 else 0 end) as bigint) as bank_transfer,
    cast(sum(case when channel = 'cash' then 1 else 0 end) as bigint) as cash
from repayments group by loan_id
