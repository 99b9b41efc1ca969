-- Uncleaned purpose spellings present in the raw table.
select distinct purpose from bank_loans_raw
where purpose in ('other', 'small_business', 'major_purchase', 'renewable_energy')
