-- uses: members, latest_records
SELECT members.*, supplier, list_size
FROM members LEFT JOIN latest_records USING (practice_code)
