SELECT as_of_date FROM as_of
