-- Repayment rows whose channel is empty after trimming spaces.
select * from repayments where trim(channel) = ''
