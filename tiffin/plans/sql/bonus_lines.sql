-- uses: detail_model
SELECT * FROM bonus_lines
