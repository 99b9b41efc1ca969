-- Load files in which every loan has the same (non-NULL) term.
select source_file, min(term) as term from bank_loans_raw group by source_file
having count(distinct term) = 1
