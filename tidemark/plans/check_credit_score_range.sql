-- Raw loan rows with a credit score outside 300..850.
select * from bank_loans_raw where credit_score < 300 or credit_score > 850
