SELECT * FROM @sales
